"""Typing, cleaning and flagging of raw observations.

``observations`` is the typed California layer of the density pipeline;
``regional_observations`` is the effort-corrected, multi-state layer of the
diversity pipeline. Both are single projections (plus a pushed-down year
filter), so Catalyst fuses them into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions import (
    clean_name,
    extrapolate,
    in_group,
    is_presence,
    is_subsampled,
    recode,
)
from tidepool.protocol import DEFAULT_PROTOCOL, SurveyProtocol
from tidepool.sources.tables import union_sources

OBSERVATION_COLUMNS = [
    "site_name", "latitude", "longitude", "survey_year", "survey_date", "depth_ft",
    "transect_number", "species_common_name", "amount", "stipe_count",
    "distance_surveyed_m", "is_presence_record", "is_subsampled",
]

REGIONAL_COLUMNS = [
    "site_name", "year", "classcode", "species", "amount_raw", "stipes_raw", "distance",
    "amount_extrapolated", "stipes_extrapolated", "latitude", "longitude", "state",
    "is_canopy_kelp", "is_no_blade_kelp",
]


def observations(raw: DataFrame, protocol: SurveyProtocol = DEFAULT_PROTOCOL) -> DataFrame:
    """Typed, cleaned and flagged observations, one row per raw row.

    The class code is trimmed of Unicode white space; the year comes from the
    ``Year`` column, never from the date; casts are strict (ANSI), so a
    malformed date fails the job.
    """
    distance = F.col("Distance").cast("double")
    amount = F.col("Amount").cast("bigint")
    return raw.select(
        F.col("Site").cast("string").alias("site_name"),
        F.col("Latitude").cast("double").alias("latitude"),
        F.col("Longitude").cast("double").alias("longitude"),
        F.col("Year").cast("bigint").alias("survey_year"),
        F.col("Date").cast("date").alias("survey_date"),
        F.col("Depth_ft").cast("double").alias("depth_ft"),
        F.col("Transect").cast("bigint").alias("transect_number"),
        clean_name("Classcode").alias("species_common_name"),
        amount.alias("amount"),
        F.col("Stipes").cast("bigint").alias("stipe_count"),
        distance.alias("distance_surveyed_m"),
        is_presence(amount, protocol.presence_amount).alias("is_presence_record"),
        is_subsampled(distance, protocol.full_transect_m).alias("is_subsampled"),
    )


def regional_rows(raw: DataFrame, protocol: SurveyProtocol = DEFAULT_PROTOCOL,
                  on_zero: str = "error") -> DataFrame:
    """Conform one state's raw rows: rename, keep raw values, extrapolate per row.

    ``on_zero`` decides what a zero distance does to a non-NULL value:
    ``"error"`` fails the job, ``"null"`` gives NULL.
    """
    full = protocol.full_transect_m
    return raw.select(
        F.col("Site").alias("site_name"),
        F.col("Year").alias("year"),
        F.col("Classcode").alias("classcode"),
        F.col("Amount").alias("amount_raw"),
        F.col("Stipes").alias("stipes_raw"),
        F.col("Distance").alias("distance"),
        extrapolate("Amount", "Distance", full, on_zero).alias("amount_extrapolated"),
        extrapolate("Stipes", "Distance", full, on_zero).alias("stipes_extrapolated"),
        F.col("Latitude").alias("latitude"),
        F.col("Longitude").alias("longitude"),
    )


def flag_species(df: DataFrame, protocol: SurveyProtocol = DEFAULT_PROTOCOL) -> DataFrame:
    """Add ``species`` (size classes recoded) and the canopy / unresolved flags.

    Matching is exact: padded or lower-case codes are neither recoded nor flagged.
    """
    species = recode("classcode", protocol.recodes)
    return (df.withColumn("species", species)
              .withColumn("is_canopy_kelp", in_group("species", protocol.canopy_species))
              .withColumn("is_no_blade_kelp", in_group("species", protocol.unresolved_taxa)))


def regional_observations(sources: dict[str, DataFrame], year: int | None = None,
                          protocol: SurveyProtocol = DEFAULT_PROTOCOL,
                          on_zero: str = "error") -> DataFrame:
    """Stack the states' rows (optionally of one year), recoded and effort-corrected.

    The year filter is applied to each source before the union so it reaches
    every parquet scan as a pushed filter.
    """
    conformed = {}
    for state, raw in sources.items():
        if year is not None:
            raw = raw.where(F.col("Year") == F.lit(year))
        conformed[state] = regional_rows(raw, protocol, on_zero)
    stacked = union_sources(conformed, "state")
    return flag_species(stacked, protocol).select(*REGIONAL_COLUMNS)

"""Focal-species density, inferred absence and the site-year density mart.

The density of a transect visit is built from the focal species' presence
rows; transects surveyed in the absence-recording era that hold no presence
row become explicit zero records. Presence and absence are summarised per
site-year separately and stacked, so a site-year with both occupied and empty
transects yields two rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tidepool.functions import (
    clean_name,
    density,
    exact_mean_from_parts,
    is_presence,
    is_subsampled,
    round_half_away,
)
from tidepool.functions.expressions import as_decimal
from tidepool.protocol import DEFAULT_PROTOCOL, SurveyProtocol

# A transect visit as the density pipeline keys it: two depths or two sets of
# coordinates on one transect make two visits.
VISIT_KEYS = ["site_name", "latitude", "longitude", "survey_year", "survey_date",
              "transect_number", "depth_ft"]
# The match key of inferred absence.
MATCH_KEYS = ["site_name", "survey_year", "survey_date", "transect_number"]
SITE_YEAR = ["site_name", "survey_year"]

DENSITY_COLUMNS = VISIT_KEYS + [
    "plant_count", "total_stipes", "distance_surveyed_m", "is_subsampled",
    "stipes_per_meter", "stipes_per_30m_extrapolated",
]
ABSENCE_COLUMNS = DENSITY_COLUMNS + ["is_absence_record"]
MART_COLUMNS = [
    "site_name", "latitude", "longitude", "survey_year", "transects_surveyed",
    "transects_subsampled", "total_stipes_site", "avg_stipes_per_meter",
    "total_stipes_extrapolated", "total_plants_site", "avg_plants_per_transect",
    "any_transects_subsampled", "earliest_survey_date", "latest_survey_date",
    "is_absence_record",
]
MART_SCHEMA = StructType([StructField(name, t) for name, t in zip(MART_COLUMNS, [
    StringType(), DoubleType(), DoubleType(), LongType(), LongType(), LongType(), LongType(),
    DoubleType(), DoubleType(), LongType(), DoubleType(), BooleanType(), DateType(), DateType(),
    BooleanType()])])


def focal_presence(obs: DataFrame, species: str, presence_col: str = "is_presence_record",
                   species_col: str = "species_common_name") -> DataFrame:
    """Presence rows of one species (exact name after trimming)."""
    return obs.where((F.col(species_col) == F.lit(species)) & F.col(presence_col))


def unit_totals(rows: DataFrame, keys: list[str], full: float = 30.0) -> DataFrame:
    """Per visit: plants (row count), stipes (sum), distance (max), densities.

    Stipes per metre is rounded to 4 dp and the 30 m extrapolation to 1 dp,
    both from the unrounded ratio; a zero or NULL distance gives NULL.
    """
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("plant_count"),
        F.sum("stipe_count").alias("total_stipes"),
        F.max("distance_surveyed_m").alias("distance_surveyed_m"),
        F.bool_or("is_subsampled").alias("is_subsampled"),
    )
    return with_densities(agg, keys, full)


def with_densities(totals: DataFrame, keys: list[str], full: float) -> DataFrame:
    """Add both densities to per-visit plants, stipes and distance."""
    ratio = density("total_stipes", "distance_surveyed_m")
    return totals.select(
        *keys, "plant_count", "total_stipes", "distance_surveyed_m", "is_subsampled",
        round_half_away(ratio, 4).alias("stipes_per_meter"),
        round_half_away(ratio * F.lit(float(full)), 1).alias("stipes_per_30m_extrapolated"),
    )


def transect_density(obs: DataFrame, protocol: SurveyProtocol = DEFAULT_PROTOCOL) -> DataFrame:
    """Focal-species plants, stipes and stipe density per transect visit."""
    focal = focal_presence(obs, protocol.focal_species)
    return unit_totals(focal, VISIT_KEYS, protocol.full_transect_m).select(*DENSITY_COLUMNS)


def visit_profile(obs: DataFrame, protocol: SurveyProtocol = DEFAULT_PROTOCOL) -> DataFrame:
    """One row per transect visit with all that the density models need of its observations.

    The focal species' plants, stipes, largest distance and subsampling; the number of rows;
    and how many of them lack a species, amount or distance. Stored once, it stands in for
    the raw table in the transect density, the absences, the site registry and their checks.
    """
    focal = F.coalesce((F.col("species_common_name") == F.lit(protocol.focal_species)) & F.col("is_presence_record"), F.lit(False))
    return obs.groupBy(*VISIT_KEYS).agg(
        F.count_if(focal).alias("plant_count"),
        F.sum(F.when(focal, F.col("stipe_count"))).alias("total_stipes"),
        F.max(F.when(focal, F.col("distance_surveyed_m"))).alias("distance_surveyed_m"),
        F.coalesce(F.bool_or(F.when(focal, F.col("is_subsampled"))), F.lit(False)).alias("is_subsampled"),
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.col(c).isNull()).alias(f"no_{c}") for c in ("species_common_name", "amount", "distance_surveyed_m")])


def density_of_visits(visits: DataFrame, protocol: SurveyProtocol = DEFAULT_PROTOCOL) -> DataFrame:
    """:func:`transect_density` from stored visit profiles."""
    occupied = visits.where(F.col("plant_count") > F.lit(0))
    return with_densities(occupied, VISIT_KEYS, protocol.full_transect_m).select(*DENSITY_COLUMNS)


def unmatched_units(surveyed: DataFrame, detected: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``surveyed`` with no equal row in ``detected`` on ``on``.

    Plain equality: a NULL in any key never matches, so such rows stay.
    They bypass the join: rows with NULL keys would all hash to one shuffle
    partition, and they cannot match anyway.
    """
    complete = None
    for k in on:
        cond = F.col(k).isNotNull()
        complete = cond if complete is None else complete & cond
    keyed = surveyed.where(complete).join(detected.select(*on), on=on, how="left_anti")
    return keyed.unionByName(surveyed.where(~complete))


def zero_records(units: DataFrame, fill: dict[str, Column]) -> DataFrame:
    """Add typed constant columns to each unit (zero metrics for absences)."""
    return units.select("*", *[c.alias(name) for name, c in fill.items()])


def transect_absences(obs: DataFrame, detected: DataFrame,
                      protocol: SurveyProtocol = DEFAULT_PROTOCOL,
                      distance_fill: Column | None = None) -> DataFrame:
    """Zero records for visits since the absence era began with no presence.

    ``detected`` holds the occupied visits (the transect density). By
    default the distance column carries the visit's depth, as the published
    mart has always done; pass ``distance_fill`` to fill it otherwise.
    """
    visits = obs.where(F.col("survey_year") >= F.lit(protocol.absence_era_start)).select(*VISIT_KEYS)
    return absences_among(visits.distinct(), detected, protocol, distance_fill)


def absences_among(visits: DataFrame, detected: DataFrame, protocol: SurveyProtocol = DEFAULT_PROTOCOL,
                   distance_fill: Column | None = None) -> DataFrame:
    """:func:`transect_absences` from distinct visits."""
    candidates = visits.where(F.col("survey_year") >= F.lit(protocol.absence_era_start)).select(*VISIT_KEYS)
    empty = unmatched_units(candidates, detected, MATCH_KEYS)
    fill = {
        "plant_count": F.lit(0).cast("bigint"),
        "total_stipes": F.lit(0).cast("bigint"),
        "distance_surveyed_m": (F.col("depth_ft") if distance_fill is None
                                else distance_fill).cast("double"),
        "is_subsampled": F.lit(False),
        "stipes_per_meter": F.lit(0.0),
        "stipes_per_30m_extrapolated": F.lit(0.0),
        "is_absence_record": F.lit(True),
    }
    return zero_records(empty, fill).select(*ABSENCE_COLUMNS)


def presence_summary(visits: DataFrame, keys: list[str] = SITE_YEAR) -> DataFrame:
    """Per site-year over occupied visits (see the mart columns).

    Two levels of aggregation: first per (site-year, transect number), which
    makes the distinct transect counts plain counts, then per site-year.
    Means are exact decimal means rounded half away from zero; the sum of
    1 dp extrapolations is summed exactly as decimals.
    """
    per_transect = visits.groupBy(*keys, "transect_number").agg(
        F.bool_or("is_subsampled").alias("sub"),
        F.sum("total_stipes").alias("stipes"),
        F.sum(as_decimal("stipes_per_meter", 4, 12)).alias("spm_sum"),
        F.count("stipes_per_meter").alias("spm_n"),
        F.sum(as_decimal("stipes_per_30m_extrapolated", 1, 15)).alias("x30_sum"),
        F.sum("plant_count").alias("plants"),
        F.count(F.lit(1)).alias("visits"),
        F.min("survey_date").alias("first_date"),
        F.max("survey_date").alias("last_date"),
    )
    t = F.col("transect_number")
    agg = per_transect.groupBy(*keys).agg(
        F.count(t).alias("transects_surveyed"),
        F.count(F.when(F.col("sub"), t)).alias("transects_subsampled"),
        F.sum("stipes").alias("total_stipes_site"),
        F.sum("spm_sum").alias("spm_sum"),
        F.sum("spm_n").alias("spm_n"),
        F.sum("x30_sum").alias("x30_sum"),
        F.sum("plants").alias("total_plants_site"),
        F.sum("visits").alias("visits"),
        F.bool_or("sub").alias("any_transects_subsampled"),
        F.min("first_date").alias("earliest_survey_date"),
        F.max("last_date").alias("latest_survey_date"),
    )
    plants_tenths = (F.col("total_plants_site").cast("decimal(30,0)"))
    return agg.select(
        *keys,
        "transects_surveyed",
        "transects_subsampled",
        "total_stipes_site",
        exact_mean_from_parts("spm_sum", "spm_n", 4).alias("avg_stipes_per_meter"),
        F.col("x30_sum").cast("double").alias("total_stipes_extrapolated"),
        "total_plants_site",
        exact_mean_from_parts(plants_tenths, "visits", 1).alias("avg_plants_per_transect"),
        "any_transects_subsampled",
        "earliest_survey_date",
        "latest_survey_date",
        F.lit(False).alias("is_absence_record"),
    )


def absence_summary(absences: DataFrame, keys: list[str] = SITE_YEAR) -> DataFrame:
    """Per site-year over empty visits: distinct transects and date span."""
    agg = absences.groupBy(*keys).agg(
        F.count_distinct("transect_number").alias("transects_surveyed"),
        F.min("survey_date").alias("earliest_survey_date"),
        F.max("survey_date").alias("latest_survey_date"),
    )
    return agg.select(
        *keys,
        "transects_surveyed",
        F.lit(0).cast("bigint").alias("transects_subsampled"),
        F.lit(0).cast("bigint").alias("total_stipes_site"),
        F.lit(0.0).alias("avg_stipes_per_meter"),
        F.lit(0.0).alias("total_stipes_extrapolated"),
        F.lit(0).cast("bigint").alias("total_plants_site"),
        F.lit(0.0).alias("avg_plants_per_transect"),
        F.lit(False).alias("any_transects_subsampled"),
        "earliest_survey_date",
        "latest_survey_date",
        F.lit(True).alias("is_absence_record"),
    )


def site_year_summary(visits: DataFrame, absences: DataFrame, sites: DataFrame) -> DataFrame:
    """The density mart: presence and absence summaries with site coordinates.

    Both summaries are stacked without merging; coordinates come from the
    site registry by equal site name (NULL when there is none).
    """
    stacked = presence_summary(visits).unionByName(absence_summary(absences))
    coords = sites.select("site_name", "latitude", "longitude")
    return stacked.join(coords, on="site_name", how="left").select(*MART_COLUMNS)


def species_visits(obs_like: DataFrame, species: str, keys: list[str],
                   protocol: SurveyProtocol = DEFAULT_PROTOCOL) -> DataFrame:
    """Per-visit totals of any species from raw-shaped rows (``Classcode`` ...).

    The class code is trimmed before the exact comparison; a row counts as a
    plant when its Amount equals the presence value.
    """
    rows = obs_like.where(
        (clean_name("Classcode") == F.lit(species))
        & is_presence("Amount", protocol.presence_amount))
    rows = rows.select(
        *keys,
        F.col("Stipes").alias("stipe_count"),
        F.col("Distance").alias("distance_surveyed_m"),
        is_subsampled("Distance", protocol.full_transect_m).alias("is_subsampled"),
    )
    return unit_totals(rows, keys, protocol.full_transect_m)

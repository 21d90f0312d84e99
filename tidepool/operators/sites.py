"""Site registries, centroids and reporting regions.

There is no site master table: sites are derived from the observations.
The density pipeline identifies a site by name alone and rounds its mean
coordinates over all years; the diversity pipeline identifies it by name and
state and uses one year's unrounded means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions import band, exact_mean, exact_mean_from_parts, round_half_away
from tidepool.functions.expressions import as_decimal
from tidepool.protocol import DEFAULT_PROTOCOL, SurveyProtocol

# Coordinates are averaged as decimals at this many fractional digits.
COORD_SCALE = 10
COORD_INTEGER_DIGITS = 10


def exact_coordinate_mean(c: str, digits: int = 6) -> Column:
    """Aggregate: exact decimal mean of a coordinate, half away from zero."""
    return exact_mean(c, digits, COORD_SCALE, COORD_INTEGER_DIGITS)


def site_history(df: DataFrame, keys: list[str], lat: str = "latitude",
                 lon: str = "longitude", year: str = "survey_year",
                 digits: int = 6) -> DataFrame:
    """Per site: row-weighted mean coordinates (exact, rounded), year span and
    number of distinct years surveyed."""
    return df.groupBy(*keys).agg(
        exact_coordinate_mean(lat, digits).alias("latitude"),
        exact_coordinate_mean(lon, digits).alias("longitude"),
        F.min(year).alias("first_survey_year"),
        F.max(year).alias("last_survey_year"),
        F.count_distinct(year).alias("years_surveyed"),
    )


def site_registry(obs: DataFrame) -> DataFrame:
    """California site list over all years, identity by name."""
    return site_history(obs, ["site_name"]).select(
        "site_name", "latitude", "longitude", "first_survey_year", "last_survey_year",
        "years_surveyed")


def registry_of_visits(visits: DataFrame) -> DataFrame:
    """:func:`site_registry` from stored visit profiles, each weighted by its number of rows."""
    rows = F.col("row_count")

    def mean(c: str) -> Column:
        # Products of exact decimals; the sum is brought back to the scale it has without weights.
        weighted = as_decimal(c, COORD_SCALE, COORD_INTEGER_DIGITS) * rows.cast("decimal(12,0)")
        total = F.sum(weighted).cast(f"decimal(30,{COORD_SCALE})")
        return exact_mean_from_parts(total, F.sum(F.when(F.col(c).isNotNull(), rows)), 6).alias(c)

    return visits.groupBy("site_name").agg(
        mean("latitude"), mean("longitude"), F.min("survey_year").alias("first_survey_year"),
        F.max("survey_year").alias("last_survey_year"), F.count_distinct("survey_year").alias("years_surveyed"))


def site_centroids(df: DataFrame, keys: list[str], lat: str = "latitude",
                   lon: str = "longitude") -> DataFrame:
    """Per site: unrounded row-weighted mean coordinates."""
    return df.groupBy(*keys).agg(F.avg(lat).alias("latitude"), F.avg(lon).alias("longitude"))


def regional_sites(regional: DataFrame, keys: list[str] = ("site_name", "state")) -> DataFrame:
    """Every site with any row in the regional observations, with its centroid."""
    return site_centroids(regional, list(keys)).select(*keys, "latitude", "longitude")


def region_of(latitude: str | Column, protocol: SurveyProtocol = DEFAULT_PROTOCOL,
              digits: int = 6) -> Column:
    """California reporting region of a latitude taken at ``digits`` dp.

    Bounds are inclusive, so a site exactly on a break goes north; a NULL
    latitude falls in the default (southern) region.
    """
    lat = F.col(latitude) if isinstance(latitude, str) else latitude
    return band(round_half_away(lat, digits), protocol.region_breaks, protocol.region_default)


def ca_region(state: str | Column, latitude: str | Column,
              protocol: SurveyProtocol = DEFAULT_PROTOCOL) -> Column:
    """Region for California rows, NULL for other states."""
    st = F.col(state) if isinstance(state, str) else state
    return F.when(st == F.lit("CA"), region_of(latitude, protocol))


def region_assignment(registry: DataFrame, protocol: SurveyProtocol = DEFAULT_PROTOCOL) -> DataFrame:
    """Each registry site with its 6 dp latitude and reporting region."""
    return registry.select(
        "site_name", "latitude",
        band("latitude", protocol.region_breaks, protocol.region_default).alias("ca_region"))


def attach_region(df: DataFrame, regions: DataFrame,
                  protocol: SurveyProtocol = DEFAULT_PROTOCOL) -> DataFrame:
    """Add ``ca_region`` by site name; NULL or unmatched names get the default."""
    r = regions.select("site_name", F.col("ca_region").alias("_region"))
    return (df.join(r, on="site_name", how="left")
              .withColumn("ca_region", F.coalesce("_region", F.lit(protocol.region_default)))
              .drop("_region"))

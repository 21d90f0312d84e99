"""Jobs on every species of the three states: densities per visit, the multi-species mart, communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import clean_name
from tidepool.operators import communities
from tidepool.plans import diversity
from tidepool.plans.audits import west_coast_site_registry
from tidepool.plans.density import mart_location
from tidepool.plans.reconcile import reconcile_tables
from tidepool.protocol import DEFAULT_PROTOCOL
from tidepool.sources.tables import intermediate_table, publish_table, raw_union, read_table


def transect_effort_corrected_density_by_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effort-corrected count of every species on each transect visit, three states, all years."""
    return communities.species_density(raw_union(spark, data_dir))


def multi_species_density_mart(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Build the density mart of every species, store it (replacing the previous version) and return it.

    It works on the raw tables with one spelling per site and species, which it stores first.
    """
    tidy = reconcile_tables(spark, data_dir, table_root)
    location = mart_location(spark, table_root, "multi_species_density_mart", data_dir)
    # Presence, effort and the lists of species all start from the densities.
    with intermediate_table(communities.species_density(raw_union(spark, tidy))) as visits:
        mart = communities.species_site_years(visits, west_coast_site_registry(spark, tidy), DEFAULT_PROTOCOL.absence_era_start)
        publish_table(mart, location)
    return read_table(spark, location, mart.schema).select(
        "state", "site_name", "survey_year", "species", "latitude", "longitude", "visits_surveyed", "visits_present",
        "total_count", "total_per_30m", "total_stipes_per_30m", "mean_per_30m", "is_absence_record")


def transect_visit_effort_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surveyed distance and species at each depth of a transect visit; split visits have several depths."""
    visit = ["state", "Site", "Year", "Date", "Transect"]
    depths = raw_union(spark, data_dir).groupBy(*visit, "Depth_ft").agg(
        F.count(F.lit(1)).alias("row_count"), F.max("Distance").alias("distance_surveyed_m"),
        F.collect_set(F.when(F.col("Amount") > F.lit(0), clean_name("Classcode"))).alias("species"))
    row = F.struct("Depth_ft", "row_count", "distance_surveyed_m", F.array_sort("species").alias("species_recorded"))
    visits = depths.groupBy(*visit).agg(F.collect_list(row).alias("depths"))
    return visits.select(*visit, F.size("depths").cast("bigint").alias("depths_in_visit"), F.inline("depths")).select(
        "state", F.col("Site").alias("site_name"), F.col("Year").alias("survey_year"),
        F.col("Date").cast("date").alias("survey_date"), F.col("Transect").alias("transect_number"),
        F.col("Depth_ft").alias("depth_ft"), "row_count", "distance_surveyed_m", "species_recorded", "depths_in_visit")


def site_community_uniqueness_2025(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each site's 2025 community adds to the variation between the sites of its state."""
    return communities.community_uniqueness(diversity.models(spark, data_dir, 2025).relative_abundance)


def site_richness_at_equal_effort(spark: SparkSession, data_dir: str, effort: int = 3,
                                  table_root: str | None = None) -> DataFrame:
    """Species of each site and year, observed and expected from ``effort`` visits."""
    return communities.richness_at_effort(raw_union(spark, reconcile_tables(spark, data_dir, table_root)), effort)

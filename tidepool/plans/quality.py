"""Data-quality jobs: the density pipeline's declared assertions and grain checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import occupancy, quality
from tidepool.operators.quality import Rule, not_null, unique
from tidepool.plans import density, diversity
from tidepool.plans.density import mart_location
from tidepool.protocol import RAW_COLUMNS, STATE_TABLES
from tidepool.sources.tables import publish_table, read_source, read_table, table_path

# The declared assertions of the density pipeline: 36 not-null rules and one
# uniqueness rule. Missing distances on old placeholder rows are a known
# gap, so that rule only warns.
SURVEY_RULES: list[Rule] = [
    *not_null("ca_observations", "site_name", "latitude", "longitude", "survey_year",
              "survey_date", "transect_number", "species_common_name", "amount"),
    Rule("ca_observations", "distance_surveyed_m", "not_null", "warn"),
    *not_null("ca_observations", "is_presence_record", "is_subsampled"),
    *not_null("kelp_transect_density", "site_name", "survey_year", "survey_date",
              "transect_number", "plant_count", "total_stipes", "distance_surveyed_m",
              "is_subsampled"),
    *not_null("kelp_transect_absences", "site_name", "survey_year", "survey_date",
              "transect_number", "is_absence_record"),
    *not_null("ca_site_registry", "site_name", "latitude", "longitude", "first_survey_year",
              "last_survey_year", "years_surveyed"),
    unique("ca_site_registry", "site_name"),
    *not_null("kelp_site_year_mart", "site_name", "latitude", "longitude", "survey_year",
              "transects_surveyed", "is_absence_record"),
]

OBSERVATION_RULES = [r for r in SURVEY_RULES if r.model == "ca_observations"]

# Documented grain of each model.
GRAINS = {
    "kelp_transect_density": ["site_name", "latitude", "longitude", "survey_year",
                              "survey_date", "transect_number", "depth_ft"],
    "kelp_transect_absences": ["site_name", "latitude", "longitude", "survey_year",
                               "survey_date", "transect_number", "depth_ft"],
    "ca_site_registry": ["site_name"],
    "kelp_site_year_mart": ["site_name", "survey_year"],
    "species_abundance_2025": ["site_name", "year", "state", "species"],
    "site_shannon_2025": ["site_name", "year", "state"],
    "regional_sites_2025": ["site_name", "state"],
    "biodiversity_mart_2025": ["site_name", "state"],
}


def _observation_nulls() -> dict[str, Column]:
    """NULLs of the observations' columns, added up over visit profiles.

    The keys of a profile stand for all its rows; the two flags are never NULL.
    """
    nulls = {c: F.sum(F.when(F.col(c).isNull(), F.col("row_count"))) for c in occupancy.VISIT_KEYS}
    nulls |= {c: F.sum(f"no_{c}") for c in ("species_common_name", "amount", "distance_surveyed_m")}
    return nulls | {c: F.sum(F.lit(0)) for c in ("is_presence_record", "is_subsampled")}


def write_quality_report(spark: SparkSession, data_dir: str, location: str) -> DataFrame:
    """Grade the 37 declared assertions, store the report at ``location`` and return it.

    The raw table is read once: all models, and the NULLs of the observations themselves,
    come from the stored visit profiles.
    """
    with density.models_from_visits(density.ca_raw(spark, data_dir)) as m:
        frames = {
            "ca_observations": m.visits,
            "kelp_transect_density": m.transect_density,
            "kelp_transect_absences": m.transect_absences,
            "ca_site_registry": m.site_registry,
            "kelp_site_year_mart": m.site_year_mart,
        }
        report = quality.validate(frames, SURVEY_RULES, {"ca_observations": _observation_nulls()})
        publish_table(report, location)
    return read_table(spark, location, report.schema)


def survey_quality_report(spark: SparkSession, data_dir: str,
                          table_root: str | None = None) -> DataFrame:
    """Grade the 37 declared assertions, store the report and return it.

    Every rule is reported whatever the others do. The grades never fail this function;
    the command line ends in failure when an error rule has failures.
    """
    return write_quality_report(spark, data_dir, mart_location(spark, table_root, "survey_quality_report", data_dir))


def run_survey_quality(spark: SparkSession, data_dir: str, report_location: str) -> DataFrame:
    """Store the assertion report, then fail if an error rule has failures.

    Every rule is reported whatever the others do; warn rules never fail the run.
    """
    stored = write_quality_report(spark, data_dir, report_location)
    quality.raise_on_error(stored)
    return stored


def survey_quality_gate(spark: SparkSession, data_dir: str,
                        table_root: str | None = None) -> DataFrame:
    """Whether the density data may be published: one row, from the stored report.

    Warnings never block. The command line ends in failure when it is not publishable.
    """
    report = survey_quality_report(spark, data_dir, table_root)
    graded = lambda status: F.count_if(F.col("status") == F.lit(status))
    name = F.concat_ws(".", "model", "column_name", "rule")
    return report.agg(
        F.count(F.lit(1)).alias("rules"), graded("pass").alias("passed"),
        graded("warn").alias("warned"), graded("error").alias("failed"),
        F.sort_array(F.collect_list(F.when(F.col("status") == F.lit("error"), name)))
        .alias("failed_rules")).withColumn("publishable", F.col("failed") == F.lit(0))


def assertion_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """California observation rows breaking a not-null rule, one row per broken rule."""
    obs = density.models(spark, data_dir).observations
    return quality.failing_rows(obs, OBSERVATION_RULES)


def not_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every raw column of the three raw tables."""
    parts = [quality.null_counts(read_source(spark, table_path(data_dir, t)), t, list(RAW_COLUMNS))
             for t in STATE_TABLES.values()]
    return reduce(DataFrame.unionByName, parts)


def grain_uniqueness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model against its documented grain: rows, distinct and duplicated keys."""
    v = diversity.models(spark, data_dir, 2025)
    with density.models_from_visits(density.ca_raw(spark, data_dir)) as d:
        frames = {
            "kelp_transect_density": d.transect_density,
            "kelp_transect_absences": d.transect_absences,
            "ca_site_registry": d.site_registry,
            "kelp_site_year_mart": d.site_year_mart,
            "species_abundance_2025": v.species_abundance,
            "site_shannon_2025": v.site_shannon,
            "regional_sites_2025": v.regional_sites,
            "biodiversity_mart_2025": v.mart,
        }
        report = reduce(DataFrame.unionByName, [quality.grain_check(frames[m], m, keys) for m, keys in GRAINS.items()])
        # One row for each model.
        return spark.createDataFrame(report.collect(), report.schema)

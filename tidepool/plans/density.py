"""Density pipeline: California Giant Kelp per transect visit and per site-year.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the raw tables
as ``<name>.parquet``; the mart jobs also take the folder of stored tables.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import occupancy, prepare, sites
from tidepool.protocol import DEFAULT_PROTOCOL, SurveyProtocol
from tidepool.sources.tables import (
    default_table_root,
    intermediate_table,
    publish_table,
    read_source,
    read_table,
    replace_rows,
    table_exists,
    table_path,
)

MART_PARTITION = ["survey_year"]


def ca_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, table_path(data_dir, "algae_ca"))


class DensityModels:
    """The density pipeline's models over one California raw table.

    Each attribute is a lazy DataFrame; models share their inputs, so a job
    that needs several of them builds one plan.
    """

    def __init__(self, raw_ca: DataFrame, protocol: SurveyProtocol = DEFAULT_PROTOCOL,
                 visits: DataFrame | None = None):
        """``visits`` may hold the stored visit profiles of ``raw_ca``; the models then start there."""
        self.protocol = protocol
        self.visits = visits
        self.observations = prepare.observations(raw_ca, protocol)
        if visits is None:
            self.transect_density = occupancy.transect_density(self.observations, protocol)
            self.transect_absences = occupancy.transect_absences(
                self.observations, self.transect_density, protocol)
            self.site_registry = sites.site_registry(self.observations)
        else:
            self.transect_density = occupancy.density_of_visits(visits, protocol)
            self.transect_absences = occupancy.absences_among(visits, self.transect_density, protocol)
            self.site_registry = sites.registry_of_visits(visits)
        self.site_year_mart = occupancy.site_year_summary(
            self.transect_density, self.transect_absences, self.site_registry)

    @property
    def region_assignment(self) -> DataFrame:
        return sites.region_assignment(self.site_registry, self.protocol)


def models(spark: SparkSession, data_dir: str,
           protocol: SurveyProtocol = DEFAULT_PROTOCOL) -> DensityModels:
    return DensityModels(ca_raw(spark, data_dir), protocol)


@contextmanager
def models_from_visits(raw_ca: DataFrame, protocol: SurveyProtocol = DEFAULT_PROTOCOL) -> Iterator[DensityModels]:
    """The models for jobs that need several of them: the raw table is read once.

    Its visit profiles are stored for the length of the ``with`` block, so results must be
    written within it.
    """
    with intermediate_table(occupancy.visit_profile(prepare.observations(raw_ca, protocol), protocol)) as visits:
        yield DensityModels(raw_ca, protocol, visits)


def ca_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, cleaned and flagged California observations, every year and species."""
    return models(spark, data_dir).observations


def kelp_transect_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Giant Kelp plants, stipes and stipe density per California transect visit."""
    return models(spark, data_dir).transect_density


def kelp_transect_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero records for transects surveyed since 2018 without Giant Kelp presence."""
    return models(spark, data_dir).transect_absences


def ca_site_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """California sites with exact 6 dp mean coordinates and survey history."""
    return models(spark, data_dir).site_registry


def ca_region_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Northern / Central / Southern region of every California registry site."""
    return models(spark, data_dir).region_assignment


def mart_location(spark: SparkSession, table_root: str | None, name: str,
                  data_dir: str | None = None) -> str:
    """Where the stored table ``name`` lives.

    Without an explicit ``table_root`` the table goes under the session's
    shared working folder, in a sub-folder keyed by the source folder, so
    marts built from different inputs never overwrite each other.
    """
    if table_root:
        return f"{table_root.rstrip('/')}/{name}"
    key = hashlib.sha1((data_dir or "").encode("utf-8")).hexdigest()[:12]
    return f"{default_table_root(spark)}/{key}/{name}"


def kelp_site_year_mart(spark: SparkSession, data_dir: str,
                        table_root: str | None = None) -> DataFrame:
    """Build the density mart, store it (replacing the previous version) and
    return the stored rows."""
    location = mart_location(spark, table_root, "kelp_site_year_mart", data_dir)
    with models_from_visits(ca_raw(spark, data_dir)) as m:
        publish_table(m.site_year_mart, location, MART_PARTITION)
    return read_table(spark, location, occupancy.MART_SCHEMA)


def density_mart_year_backfill(spark: SparkSession, data_dir: str, years=(2024, 2025),
                               table_root: str | None = None) -> DataFrame:
    """Recompute the density mart for ``years`` and replace only those years
    in the stored mart; other years keep their stored rows.

    Site coordinates still come from every year of the site. Returns the
    stored rows of ``years``. Without a stored mart, all of it is built.
    """
    chosen = F.col("survey_year").isin([int(y) for y in years])
    location = mart_location(spark, table_root, "kelp_site_year_mart", data_dir)
    with models_from_visits(ca_raw(spark, data_dir)) as m:
        if table_exists(spark, location):
            replace_rows(m.site_year_mart.where(chosen), location, chosen, MART_PARTITION)
        else:
            publish_table(m.site_year_mart, location, MART_PARTITION)
    return read_table(spark, location, occupancy.MART_SCHEMA).where(chosen)


def kelp_transect_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transect visit since 2018 marked present or absent, with its region."""
    m = models(spark, data_dir)
    present = (m.transect_density
               .where(F.col("survey_year") >= F.lit(m.protocol.absence_era_start))
               .withColumn("is_absence_record", F.lit(False)))
    stacked = present.unionByName(m.transect_absences)
    return sites.attach_region(stacked, m.region_assignment, m.protocol).select(
        *occupancy.ABSENCE_COLUMNS, "ca_region")

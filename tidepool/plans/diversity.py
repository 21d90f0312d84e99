"""Diversity pipeline: effort-corrected abundance and site diversity, three states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import diversity, prepare, sites
from tidepool.protocol import DEFAULT_PROTOCOL, STATE_TABLES, SurveyProtocol
from tidepool.sources.tables import publish_table, read_state_sources, read_table
from tidepool.plans.density import mart_location


class DiversityModels:
    """The diversity pipeline's models for one survey year (or every year).

    With ``year=None`` every row counts, year joins the site key and a zero
    distance yields NULL instead of failing (``on_zero="null"``).
    """

    def __init__(self, sources: dict[str, DataFrame], year: int | None,
                 protocol: SurveyProtocol = DEFAULT_PROTOCOL, on_zero: str = "error"):
        self.year = year
        self.protocol = protocol
        self.regional_observations = prepare.regional_observations(
            sources, year, protocol, on_zero)
        self.species_abundance = diversity.abundance(self.regional_observations)
        self.site_shannon = diversity.site_diversity(self.species_abundance)
        site_keys = ["site_name", "state"] if year is not None else ["site_name", "state", "year"]
        self.regional_sites = sites.regional_sites(self.regional_observations, site_keys)

    @property
    def relative_abundance(self) -> DataFrame:
        return diversity.relative_abundance(self.species_abundance)

    @property
    def mart(self) -> DataFrame:
        if self.year is not None:
            return diversity.biodiversity_summary(
                self.regional_sites, self.site_shannon, self.year, ["site_name", "state"],
                self.protocol)
        return diversity.biodiversity_summary(
            self.regional_sites, self.site_shannon, None, ["site_name", "state", "year"],
            self.protocol)


def models(spark: SparkSession, data_dir: str, year: int | None = 2025,
           protocol: SurveyProtocol = DEFAULT_PROTOCOL, on_zero: str | None = None,
           states=tuple(STATE_TABLES)) -> DiversityModels:
    if on_zero is None:
        on_zero = "error" if year is not None else "null"
    return DiversityModels(read_state_sources(spark, data_dir, states), year, protocol, on_zero)


def regional_observations_2025(spark: SparkSession, data_dir: str) -> DataFrame:
    """2025 rows of the three states, recoded, effort-corrected and flagged."""
    return models(spark, data_dir).regional_observations


def species_abundance_2025(spark: SparkSession, data_dir: str) -> DataFrame:
    """One positive effort-corrected abundance per site, state and species in 2025."""
    return models(spark, data_dir).species_abundance.select(*diversity.ABUNDANCE_COLUMNS)


def site_shannon_2025(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shannon index and richness of each site with positive 2025 abundance."""
    return models(spark, data_dir).site_shannon


def regional_sites_2025(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every site surveyed in 2025 in any state, with unrounded mean coordinates."""
    return models(spark, data_dir).regional_sites


def species_relative_abundance_2025(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each species' share of its site's 2025 abundance."""
    return models(spark, data_dir).relative_abundance.select(
        *diversity.ABUNDANCE_COLUMNS, "site_total", "p")


def biodiversity_mart(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """The diversity mart of one year, ordered by state and site (not stored)."""
    return diversity.order_sites(models(spark, data_dir, year).mart)


def biodiversity_mart_2025(spark: SparkSession, data_dir: str,
                           table_root: str | None = None) -> DataFrame:
    """Build the 2025 diversity mart, store it sorted (replacing the previous
    version) and return the stored rows in state, site order."""
    mart = diversity.order_sites(models(spark, data_dir, 2025).mart)
    location = mart_location(spark, table_root, "biodiversity_mart_2025", data_dir)
    publish_table(mart, location)
    return diversity.order_sites(read_table(spark, location, mart.schema))


def multi_year_site_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The diversity mart for every survey year, with year in the site key."""
    return models(spark, data_dir, None).mart

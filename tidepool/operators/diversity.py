"""Effort-corrected species abundance and community diversity.

Abundance uses extrapolated stipes for canopy kelp and extrapolated counts
for every other resolved taxon. Diversity per site is the Shannon index H'
(natural log), species richness, Pielou evenness J' and the Hill number 1D.

H' is computed in one aggregation per site as ln T - (sum a ln a) / T, which
equals -sum p ln p with p = a / T, so no window (and no second shuffle) is
needed; the explicit shares are available from :func:`relative_abundance`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions import hill_1d, pielou, round_half_away
from tidepool.operators.sites import ca_region
from tidepool.protocol import DEFAULT_PROTOCOL, SurveyProtocol

SITE_KEYS = ["site_name", "year", "state"]
ABUNDANCE_COLUMNS = SITE_KEYS + ["species", "normalized_amount"]
SHANNON_COLUMNS = SITE_KEYS + ["shannon_index", "species_richness"]
MART_COLUMNS = ["site_name", "year", "state", "latitude", "longitude", "shannon_index",
                "species_richness", "pielou_evenness", "hill_1d", "ca_region"]


def proxy_measure(canopy: str = "is_canopy_kelp", unresolved: str = "is_no_blade_kelp",
                  stipes: str = "stipes_extrapolated", amount: str = "amount_extrapolated") -> Column:
    """Per-row abundance proxy: stipes for canopy rows, the count for other
    resolved rows, NULL for unresolved taxa. A canopy row never falls back
    to its count."""
    return (F.when(F.col(canopy), F.col(stipes))
             .when(~F.col(unresolved), F.col(amount)))


def abundance(regional: DataFrame, keys: list[str] = SITE_KEYS,
              species: str = "species") -> DataFrame:
    """One positive abundance per site and species.

    Canopy and other taxa are summed in one conditional aggregation (the
    flags depend only on the species, a grouping key); zero, negative and
    NULL totals are dropped, which keeps the logarithm defined.
    """
    agg = regional.groupBy(*keys, species).agg(F.sum(proxy_measure()).alias("normalized_amount"))
    return agg.where(F.col("normalized_amount") > F.lit(0.0))


def relative_abundance(abund: DataFrame, keys: list[str] = SITE_KEYS,
                       measure: str = "normalized_amount") -> DataFrame:
    """Each row's share p of its site's total (a whole-partition window)."""
    w = Window.partitionBy(*keys)
    return (abund.withColumn("site_total", F.sum(measure).over(w))
                 .withColumn("p", F.col(measure) / F.col("site_total")))


def diversity_indices(abund: DataFrame, keys: list[str] = SITE_KEYS,
                      measure: str = "normalized_amount", species: str = "species") -> DataFrame:
    """Shannon H' (4 dp, never negative zero) and richness per site.

    ``abund`` holds one row per site and species, so richness is the count of
    non-NULL species; a NULL species enters H' but not richness.
    """
    a = F.col(measure)
    agg = abund.groupBy(*keys).agg(
        F.sum(a).alias("_t"),
        F.sum(a * F.ln(a)).alias("_alna"),
        F.count(species).alias("species_richness"),
    )
    h = F.ln(F.col("_t")) - F.col("_alna") / F.col("_t")
    # H' is non-negative; clamp the rounding noise of one-species sites.
    h = F.greatest(h, F.lit(0.0))
    return agg.select(*keys, round_half_away(h, 4).alias("shannon_index"), "species_richness")


def site_diversity(abund: DataFrame, keys: list[str] = SITE_KEYS) -> DataFrame:
    return diversity_indices(abund, keys).select(*keys, "shannon_index", "species_richness")


def with_evenness(df: DataFrame) -> DataFrame:
    """Add Pielou J' and Hill 1D from the rounded H' and the richness."""
    return (df.withColumn("pielou_evenness", pielou("shannon_index", "species_richness"))
              .withColumn("hill_1d", hill_1d("shannon_index")))


def biodiversity_summary(sites: DataFrame, diversity: DataFrame, year: int | None,
                         on: list[str] = ("site_name", "state"),
                         protocol: SurveyProtocol = DEFAULT_PROTOCOL) -> DataFrame:
    """The diversity mart: every site of ``sites`` with its indices.

    Sites without a diversity row get H' 0.0 and richness 0 (so J' 0.0 and
    1D 1.0). When ``year`` is given the sites carry no year column and the
    mart's year is that constant; otherwise ``year`` must be part of ``on``.
    """
    on = list(on)
    div_cols = [c for c in on] + ["shannon_index", "species_richness"]
    joined = sites.join(diversity.select(*div_cols), on=on, how="left")
    year_col = F.lit(year).cast("bigint") if year is not None else F.col("year")
    out = joined.select(
        "site_name",
        year_col.alias("year"),
        "state",
        "latitude",
        "longitude",
        F.coalesce("shannon_index", F.lit(0.0)).alias("shannon_index"),
        F.coalesce("species_richness", F.lit(0).cast("bigint")).alias("species_richness"),
    )
    return (with_evenness(out)
            .withColumn("ca_region", ca_region("state", "latitude", protocol))
            .select(*MART_COLUMNS))


def order_sites(df: DataFrame) -> DataFrame:
    """State, then site name, ascending with NULL first."""
    return df.orderBy(F.col("state").asc_nulls_first(), F.col("site_name").asc_nulls_first())

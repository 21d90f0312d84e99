"""Dashboard reports derived from the two marts and the models under them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions import exact_mean, round_half_away
from tidepool.operators import diversity as div_ops
from tidepool.operators import occupancy, prepare, sites
from tidepool.operators.ranking import top_n
from tidepool.plans import density, diversity
from tidepool.plans.audits import _species
from tidepool.protocol import DEFAULT_PROTOCOL
from tidepool.sources.tables import read_state_sources, union_sources


# ---------------------------------------------------------------------------
# Diversity reports
# ---------------------------------------------------------------------------

def region_diversity_summary_2025(spark: SparkSession, data_dir: str) -> DataFrame:
    """2025 site diversity per state and California region (NULL outside CA)."""
    mart = diversity.models(spark, data_dir, 2025).mart
    r = F.col("species_richness")
    return mart.groupBy("state", "ca_region").agg(
        F.count(F.lit(1)).alias("sites"),
        exact_mean("shannon_index", 4, 4).alias("mean_shannon"),
        exact_mean("hill_1d", 4, 4).alias("mean_hill_1d"),
        exact_mean(r, 2, 0, 18).alias("mean_richness"),
        F.count_if(r == F.lit(0)).alias("empty_sites"),
        F.count_if(r == F.lit(1)).alias("single_species_sites"),
    )


def site_diversity_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in H' and richness of each site between its first and last year."""
    rows = diversity.models(spark, data_dir, None).mart.where(F.col("site_name").isNotNull())
    y = F.col("year")
    per_site = rows.where(y.isNotNull()).groupBy("site_name", "state").agg(
        F.count_distinct(y).alias("_years"),
        F.min(y).alias("first_year"),
        F.max(y).alias("last_year"),
        F.min_by(F.struct("shannon_index", "species_richness"), y).alias("_first"),
        F.max_by(F.struct("shannon_index", "species_richness"), y).alias("_last"),
    )
    return per_site.where(F.col("_years") >= F.lit(2)).select(
        "site_name", "state", "first_year", "last_year",
        F.col("_first.shannon_index").alias("shannon_first"),
        F.col("_last.shannon_index").alias("shannon_last"),
        round_half_away(F.col("_last.shannon_index") - F.col("_first.shannon_index"), 4)
        .alias("shannon_change"),
        F.col("_first.species_richness").alias("richness_first"),
        F.col("_last.species_richness").alias("richness_last"),
    )


def state_gamma_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diversity of the pooled community of each state and year (all sites)."""
    regional = prepare.regional_observations(
        read_state_sources(spark, data_dir), None, DEFAULT_PROTOCOL, on_zero="null")
    keys = ["state", "year"]
    abund = div_ops.abundance(regional, keys)
    idx = div_ops.with_evenness(div_ops.diversity_indices(abund, keys))
    site_counts = regional.groupBy(*keys).agg(F.count_distinct("site_name").alias("sites"))
    site_counts = site_counts.select(*[F.col(k).alias(f"_{k}") for k in keys], "sites")
    cond = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return idx.join(site_counts, cond, "left").select(
        "state", "year", "shannon_index", "species_richness", "pielou_evenness",
        "hill_1d", F.coalesce("sites", F.lit(0).cast("bigint")).alias("sites"))


def dominant_species_2025(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most abundant species of each 2025 site and its share of the site.

    Ties go to the first non-NULL species in code-point order, NULL last;
    picked with one ``min`` over (-amount, is-null, species), so no window.
    """
    abund = diversity.models(spark, data_dir, 2025).species_abundance
    a = F.col("normalized_amount")
    pick = F.struct((-a).alias("neg"), F.col("species").isNull().alias("nul"),
                    F.col("species").alias("species"), a.alias("amount"))
    agg = abund.groupBy("site_name", "state").agg(
        F.min(pick).alias("_top"), F.sum(a).alias("_total"))
    return agg.select(
        "site_name", "state", F.col("_top.species").alias("species"),
        F.col("_top.amount").alias("normalized_amount"),
        round_half_away(F.col("_top.amount") / F.col("_total"), 4).alias("share"))


def top_diverse_sites_2025(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` sites of each state with the highest Hill number in 2025."""
    mart = diversity.models(spark, data_dir, 2025).mart
    ranked = top_n(mart, ["state"],
                   [F.col("hill_1d").desc(), F.col("species_richness").desc(),
                    F.col("site_name").asc_nulls_last()], n)
    return ranked.select("state", "place", "site_name", "hill_1d", "species_richness",
                         "shannon_index")


def state_species_totals_2025(spark: SparkSession, data_dir: str) -> DataFrame:
    """2025 abundance of each species per state, its sites and share of the state."""
    abund = diversity.models(spark, data_dir, 2025).species_abundance
    per = abund.groupBy("state", "species").agg(
        F.count(F.lit(1)).alias("sites"), F.sum("normalized_amount").alias("total_amount"))
    state_total = F.sum("total_amount").over(Window.partitionBy("state"))
    return per.select("state", "species", "sites", "total_amount",
                      round_half_away(F.col("total_amount") / state_total, 4).alias("state_share"))


def effort_correction_effect_2025(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw against effort-corrected 2025 totals per state and species."""
    obs = diversity.models(spark, data_dir, 2025).regional_observations
    canopy = F.col("is_canopy_kelp")
    counted = (canopy & F.col("stipes_extrapolated").isNotNull()) | (
        ~canopy & ~F.col("is_no_blade_kelp") & F.col("amount_extrapolated").isNotNull())
    raw = F.when(canopy, F.col("stipes_raw")).otherwise(F.col("amount_raw"))
    corrected = F.when(canopy, F.col("stipes_extrapolated")).otherwise(F.col("amount_extrapolated"))
    agg = obs.where(counted).groupBy("state", "species").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(raw).cast("bigint").alias("raw_total"),
        F.sum(corrected).alias("corrected_total"))
    return agg.withColumn("ratio", F.try_divide(F.col("corrected_total"),
                                                F.col("raw_total").cast("double")))


# ---------------------------------------------------------------------------
# Density reports
# ---------------------------------------------------------------------------

def _with_region(df: DataFrame, m: density.DensityModels) -> DataFrame:
    return sites.attach_region(df, m.region_assignment, m.protocol)


def kelp_occupancy_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of surveyed transects holding Giant Kelp per region and year since 2018."""
    occ = density.kelp_transect_occupancy(spark, data_dir)
    absent = F.col("is_absence_record")
    agg = occ.groupBy("ca_region", "survey_year").agg(
        F.count_if(~absent).alias("occupied"), F.count_if(absent).alias("empty"))
    total = F.col("occupied") + F.col("empty")
    return agg.withColumn("occupancy",
                          round_half_away(F.col("occupied") / total.cast("double"), 4))


def kelp_density_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Giant Kelp transect density per region and year, all years."""
    m = density.models(spark, data_dir)
    dens = _with_region(m.transect_density, m)
    return dens.groupBy("ca_region", "survey_year").agg(
        F.count(F.lit(1)).alias("transects"),
        F.count_distinct("site_name").alias("sites"),
        F.sum("plant_count").alias("total_plants"),
        F.sum("total_stipes").alias("total_stipes"),
        exact_mean("stipes_per_meter", 4, 4, 12).alias("mean_stipes_per_meter"),
    )


def density_quantiles_by_region_year(spark: SparkSession, data_dir: str,
                                     accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of stipe density per region and year.

    ``percentile_approx`` keeps a bounded sketch per group, so a huge group
    never has to be sorted in one task; ``n`` is exact.
    """
    m = density.models(spark, data_dir)
    vals = _with_region(m.transect_density, m).where(F.col("stipes_per_meter").isNotNull())
    q = F.percentile_approx("stipes_per_meter", [0.5, 0.9], accuracy)
    return vals.groupBy("ca_region", "survey_year").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "ca_region", "survey_year", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def top_kelp_sites_by_year(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` sites with the most extrapolated Giant Kelp stipes in each year."""
    mart = density.models(spark, data_dir).site_year_mart
    rows = mart.where(~F.col("is_absence_record")
                      & F.col("total_stipes_extrapolated").isNotNull())
    ranked = top_n(rows, ["survey_year"],
                   [F.col("total_stipes_extrapolated").desc(), F.col("site_name").asc_nulls_last()],
                   n)
    return ranked.select("survey_year", "place", "site_name", "total_stipes_extrapolated",
                         "total_plants_site", "transects_surveyed")


def kelp_density_vs_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Giant Kelp density beside algal diversity for each California site-year."""
    div = (diversity.models(spark, data_dir, None, states=("CA",)).mart
           .where((F.col("state") == F.lit("CA")) & F.col("site_name").isNotNull()))
    kelp = (density.models(spark, data_dir).site_year_mart
            .where(~F.col("is_absence_record"))
            .select("site_name", F.col("survey_year").alias("year"),
                    "total_stipes_extrapolated", "avg_stipes_per_meter", "total_plants_site",
                    F.lit(True).alias("_kelp")))
    j = div.join(kelp, on=["site_name", "year"], how="left")
    return j.select(
        "site_name", "year", "shannon_index", "species_richness", "hill_1d",
        F.when(F.col("_kelp").isNull(), F.lit(0.0)).otherwise(F.col("total_stipes_extrapolated"))
        .alias("total_stipes_extrapolated"),
        F.when(F.col("_kelp").isNull(), F.lit(0.0)).otherwise(F.col("avg_stipes_per_meter"))
        .alias("avg_stipes_per_meter"),
        F.when(F.col("_kelp").isNull(), F.lit(0).cast("bigint")).otherwise(
            F.col("total_plants_site")).alias("total_plants_site"),
        F.col("_kelp").isNotNull().alias("kelp_present"))


def site_coordinate_mart_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry (all years, 6 dp) against 2025 diversity-mart coordinates per CA site."""
    reg = density.models(spark, data_dir).site_registry.where(F.col("site_name").isNotNull())
    cur = (diversity.models(spark, data_dir, 2025, states=("CA",)).regional_sites
           .where((F.col("state") == F.lit("CA")) & F.col("site_name").isNotNull()))
    j = reg.select("site_name", F.col("latitude").alias("registry_latitude"),
                   F.col("longitude").alias("registry_longitude")).join(
        cur.select("site_name", F.col("latitude").alias("mart_latitude"),
                   F.col("longitude").alias("mart_longitude")), on="site_name", how="inner")
    return j.select("site_name", "registry_latitude", "registry_longitude", "mart_latitude",
                    "mart_longitude",
                    (F.col("mart_latitude") - F.col("registry_latitude")).alias("lat_diff"),
                    (F.col("mart_longitude") - F.col("registry_longitude")).alias("lon_diff"))


def canopy_species_site_year_density(spark: SparkSession, data_dir: str,
                                     species: str = "Feather Boa Kelp") -> DataFrame:
    """Presence-side density summary per state, site and year for a canopy species."""
    raw = union_sources(read_state_sources(spark, data_dir))
    keyed = raw.select(
        "state", F.col("Site").alias("site_name"), F.col("Latitude").alias("latitude"),
        F.col("Longitude").alias("longitude"), F.col("Year").alias("survey_year"),
        F.col("Date").cast("date").alias("survey_date"),
        F.col("Transect").alias("transect_number"), F.col("Depth_ft").alias("depth_ft"),
        "Classcode", "Amount", "Stipes", "Distance")
    visit_keys = ["state"] + occupancy.VISIT_KEYS
    visits = occupancy.species_visits(keyed, species, visit_keys)
    summary = occupancy.presence_summary(visits, ["state", "site_name", "survey_year"])
    return summary.select(
        "state", "site_name", F.col("survey_year").alias("year"),
        F.col("transects_surveyed").alias("transects_occupied"),
        F.col("total_plants_site").alias("total_plants"),
        F.col("total_stipes_site").alias("total_stipes"),
        "avg_stipes_per_meter", "total_stipes_extrapolated",
        F.col("any_transects_subsampled").alias("any_subsampled"))


def site_species_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species turnover of each site between consecutive surveyed years.

    Species present in a year are the trimmed, size-class-recoded class codes
    with ``Amount > 0``. For every surveyed (state, site, year) that has an
    earlier surveyed year, compares its species set with the previous year's:
    species gained, lost and shared, and the Jaccard similarity
    shared / (gained + lost + shared), NULL when both sets are empty.

    Each present species is emitted once for its own year and once for the
    site's next surveyed year, and one grouping per (site, year, species)
    tells the two apart, so no set is ever collected into one row.
    """
    raw = union_sources(read_state_sources(spark, data_dir)).where(
        F.col("Site").isNotNull() & F.col("Year").isNotNull())
    keys = ["state", "Site"]
    years = raw.select(*keys, "Year").distinct()
    next_year = F.lead("Year").over(Window.partitionBy(*keys).orderBy("Year"))
    steps = years.withColumn("next_year", next_year)
    present = (raw.withColumn("species", _species())
                  .where((F.col("Amount") > F.lit(0)) & F.col("species").isNotNull())
                  .select(*keys, "Year", "species").distinct())
    carried = (present.join(steps.where(F.col("next_year").isNotNull()), on=[*keys, "Year"])
                      .select(*keys, F.col("next_year").alias("Year"), "species",
                              F.lit(True).alias("prev")))
    marks = (present.withColumn("prev", F.lit(False))
             .select(*keys, "Year", "species", "prev").unionByName(carried))
    per_species = marks.groupBy(*keys, "Year", "species").agg(
        F.bool_or(~F.col("prev")).alias("cur"), F.bool_or("prev").alias("had"))
    counts = per_species.groupBy(*keys, "Year").agg(
        F.count_if(F.col("cur") & ~F.col("had")).alias("gained"),
        F.count_if(~F.col("cur") & F.col("had")).alias("lost"),
        F.count_if(F.col("cur") & F.col("had")).alias("shared"))
    with_prev = steps.select(*keys, F.col("next_year").alias("Year"),
                             F.col("Year").alias("previous_year")).where(F.col("Year").isNotNull())
    j = with_prev.join(counts, on=[*keys, "Year"], how="left")
    zero = F.lit(0).cast("bigint")
    gained, lost, shared = (F.coalesce(F.col(c), zero) for c in ("gained", "lost", "shared"))
    total = gained + lost + shared
    return j.select(
        "state", F.col("Site").alias("site_name"), F.col("Year").alias("year"), "previous_year",
        gained.alias("gained"), lost.alias("lost"), shared.alias("shared"),
        F.when(total > F.lit(0), round_half_away(shared / total.cast("double"), 4))
        .alias("jaccard"))

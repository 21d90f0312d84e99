"""Audits and survey-coverage reports over the raw tables of the three states.

All of them read the raw rows as exported (nothing trimmed unless stated) so
they can point the survey team at rows to fix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import clean_name, exact_mean, normalize_name, recode
from tidepool.operators.sites import COORD_INTEGER_DIGITS, COORD_SCALE, ca_region
from tidepool.protocol import DEFAULT_PROTOCOL, RAW_COLUMNS
from tidepool.sources.tables import raw_union, read_source, table_path


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL; keeps the left key columns."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def _species(classcode: str = "Classcode") -> F.Column:
    """Trimmed class code with the size classes recoded."""
    return recode(clean_name(classcode), DEFAULT_PROTOCOL.recodes)


def west_coast_raw_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row of the three states, tagged with its state; values untouched."""
    return raw_union(spark, data_dir)


def site_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site names used in more than one state."""
    raw = raw_union(spark, data_dir).where(F.col("Site").isNotNull())
    per_state = raw.groupBy("Site", "state").agg(F.count(F.lit(1)).alias("n"))
    agg = per_state.groupBy("Site").agg(
        F.array_sort(F.collect_list("state")).alias("states"),
        F.sum("n").alias("row_count"))
    return agg.where(F.size("states") >= F.lit(2)).select(
        F.col("Site").alias("site_name"), "states", "row_count")


def site_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of one site name that differ only in case or white space."""
    raw = raw_union(spark, data_dir).where(F.col("Site").isNotNull())
    per_value = raw.groupBy("state", "Site").agg(F.count(F.lit(1)).alias("n"))
    agg = per_value.groupBy("state", normalize_name("Site").alias("normalized_name")).agg(
        F.array_sort(F.collect_list("Site")).alias("variants"),
        F.sum("n").alias("row_count"))
    return agg.where(F.size("variants") >= F.lit(2)).select(
        "state", "normalized_name", "variants", "row_count")


def duplicate_observation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows occurring more than once in their table, with their copy count."""
    raw = raw_union(spark, data_dir)
    keys = ["state", *RAW_COLUMNS]
    # Equal rows are gathered first: as few are equal, counting them before would only fill each task's memory.
    return (raw.repartition(*keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
               .where(F.col("copies") >= F.lit(2)))


def placeholder_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-populated California rows per site-year, flagged by recording era."""
    ca = read_source(spark, table_path(data_dir, "algae_ca"))
    ph = ca.where(F.col("Amount") == F.lit(0))
    d = F.col("Distance")
    agg = ph.groupBy(F.col("Site").alias("site_name"), F.col("Year").alias("year")).agg(
        F.count(F.lit(1)).alias("placeholder_rows"),
        F.count_if(d.isNull()).alias("null_distance_rows"),
        F.count_if(d == F.lit(0.0)).alias("zero_distance_rows"),
        F.count_distinct(clean_name("Classcode")).alias("species"),
    )
    return agg.withColumn(
        "expected", F.col("year") < F.lit(DEFAULT_PROTOCOL.absence_era_start))


def year_date_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose date lies in another year than their Year column."""
    raw = raw_union(spark, data_dir)
    date_year = F.substring("Date", 1, 4).try_cast("bigint")
    bad = raw.where(F.col("Date").isNotNull() & F.col("Year").isNotNull()
                    & (date_year != F.col("Year")))
    return bad.groupBy("state", F.col("Site").alias("site_name"), F.col("Year").alias("year"),
                       F.col("Date").alias("date")).agg(F.count(F.lit(1)).alias("row_count"))


def canopy_stipes_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canopy rows breaking the one-plant-per-row, stipes-recorded convention."""
    raw = raw_union(spark, data_dir)
    canopy = F.coalesce(clean_name("Classcode").isin(list(DEFAULT_PROTOCOL.canopy_species)),
                        F.lit(False))
    amount, stipes = F.col("Amount"), F.col("Stipes")
    return raw.groupBy("state", F.col("Year").alias("year")).agg(
        F.count_if(canopy).alias("canopy_rows"),
        F.count_if(canopy & (amount >= F.lit(1)) & stipes.isNull()).alias("canopy_null_stipes"),
        F.count_if(canopy & amount.isNotNull() & ~amount.isin(0, 1)).alias("canopy_amount_not_one"),
        F.count_if(~canopy & stipes.isNotNull()).alias("other_with_stipes"),
    )


def coordinate_drift_audit(spark: SparkSession, data_dir: str,
                           threshold: float = 0.002) -> DataFrame:
    """Spread of each site's recorded coordinates over all years."""
    raw = raw_union(spark, data_dir).where(
        F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull())
    agg = raw.groupBy("state", F.col("Site").alias("site_name")).agg(
        F.count(F.lit(1)).alias("rows_with_coordinates"),
        F.min("Latitude").alias("lat_min"), F.max("Latitude").alias("lat_max"),
        F.min("Longitude").alias("lon_min"), F.max("Longitude").alias("lon_max"))
    lat_spread = F.col("lat_max") - F.col("lat_min")
    lon_spread = F.col("lon_max") - F.col("lon_min")
    return agg.select(
        "state", "site_name", "rows_with_coordinates", "lat_min", "lat_max", "lon_min",
        "lon_max", lat_spread.alias("lat_spread"), lon_spread.alias("lon_spread"),
        ((lat_spread > F.lit(threshold)) | (lon_spread > F.lit(threshold))).alias("moved"))


def transect_depth_split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """California transect visits recorded at more than one depth."""
    ca = read_source(spark, table_path(data_dir, "algae_ca"))
    visits = ca.where(F.col("Site").isNotNull() & F.col("Date").isNotNull()
                      & F.col("Transect").isNotNull())
    per_depth = visits.groupBy("Site", "Date", "Transect", "Depth_ft").agg(
        F.count(F.lit(1)).alias("n"), F.min("Year").alias("y"))
    agg = per_depth.groupBy("Site", "Date", "Transect").agg(
        F.array_sort(F.collect_list("Depth_ft")).alias("_depths"),
        F.min("y").alias("year"), F.sum("n").alias("row_count"))
    depths = F.filter("_depths", lambda x: x.isNotNull())
    return agg.where(F.size(depths) >= F.lit(2)).select(
        F.col("Site").alias("site_name"), F.col("Date").cast("date").alias("survey_date"),
        F.col("Transect").alias("transect_number"), "year", depths.alias("depths"), "row_count")


def distance_effort_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surveyed distance per state and year against the protocol bands."""
    raw = raw_union(spark, data_dir)
    d = F.col("Distance")
    full = F.lit(DEFAULT_PROTOCOL.full_transect_m)
    minimum = F.lit(DEFAULT_PROTOCOL.minimum_segment_m)
    return raw.groupBy("state", F.col("Year").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(d.isNull()).alias("null_distance"),
        F.count_if(d == F.lit(0.0)).alias("zero_distance"),
        F.count_if((d > F.lit(0.0)) & (d < minimum)).alias("below_minimum"),
        F.count_if((d >= minimum) & (d < full)).alias("subsampled"),
        F.count_if(d == full).alias("full"),
        F.count_if(d > full).alias("over_full"),
        F.count_if(d < F.lit(0.0)).alias("negative"),
    )


def classcode_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw class code per state with its cleaned form and species."""
    raw = raw_union(spark, data_dir)
    agg = raw.groupBy("state", F.col("Classcode").alias("classcode")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("Year").alias("first_year"), F.max("Year").alias("last_year"))
    cleaned = clean_name("classcode")
    return agg.select(
        "state", "classcode", cleaned.alias("cleaned"),
        recode(cleaned, DEFAULT_PROTOCOL.recodes).alias("species"),
        F.coalesce(F.col("classcode") != cleaned, F.lit(False)).alias("padded"),
        "row_count", "first_year", "last_year")


def _present(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_union(spark, data_dir)
    return raw.withColumn("species", _species()).where(
        (F.col("Amount") > F.lit(0)) & F.col("species").isNotNull())


def species_occurrence_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and how often each species was present, per state and year."""
    keys = ["state", "Year", "species"]
    rows = _present(spark, data_dir).select(*keys, "Site", "Date", "Transect", "Amount")
    # Visits, then sites, then species: each row is held once, not once for every distinct count.
    visits = rows.repartition(*keys, "Site", "Date", "Transect").groupBy(*keys, "Site", "Date", "Transect").agg(
        F.count(F.lit(1)).alias("n"), F.sum("Amount").alias("amount"))
    complete = F.col("Site").isNotNull() & F.col("Date").isNotNull() & F.col("Transect").isNotNull()
    sites = visits.groupBy(*keys, "Site").agg(
        F.sum("n").alias("n"), F.sum("amount").alias("amount"), F.count_if(complete).alias("visits"))
    return sites.groupBy("state", F.col("Year").alias("year"), "species").agg(
        F.sum("n").alias("presence_rows"), F.sum("amount").alias("total_amount"),
        F.count("Site").alias("sites_present"), F.sum("visits").alias("transect_visits"))


def species_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last year each species was present in each state."""
    pres = _present(spark, data_dir)
    return pres.groupBy("state", "species").agg(
        F.min("Year").alias("first_year"), F.max("Year").alias("last_year"),
        F.count_distinct("Year").alias("years_present"),
        F.count_distinct("Site").alias("sites_present"),
        F.count(F.lit(1)).alias("presence_rows"),
    )


def species_absence_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit absence records of every species on CA transect visits since 2018.

    A visit's absences are what its species leave of the list of all species found since
    then. The list is as long as the class-code vocabulary and comes from a scalar subquery,
    so visits are grouped once and never paired with species they hold.
    """
    ca = read_source(spark, table_path(data_dir, "algae_ca"))
    found = F.when(F.col("Amount") > F.lit(0), clean_name("Classcode"))
    era = ca.where(F.col("Year") >= F.lit(DEFAULT_PROTOCOL.absence_era_start)).select(
        "Site", "Year", "Date", "Transect", found.alias("species"))
    known = era.agg(F.collect_set("species")).scalar()
    visits = era.dropna(subset=["Site", "Year", "Date", "Transect"]).groupBy("Site", "Year", "Date", "Transect").agg(
        F.collect_set("species").alias("present"))
    return visits.select(
        F.explode(F.array_except(known, F.col("present"))).alias("species"), F.col("Site").alias("site_name"),
        F.col("Year").alias("survey_year"), F.col("Date").cast("date").alias("survey_date"),
        F.col("Transect").alias("transect_number"))


def site_survey_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, transects, subsampling and metres surveyed per site and year."""
    raw = raw_union(spark, data_dir)
    keys = ["state", "Site", "Year"]
    per_visit = raw.groupBy(*keys, "Date", "Transect").agg(
        F.count(F.lit(1)).alias("n"),
        F.bool_or(F.col("Distance") < F.lit(DEFAULT_PROTOCOL.full_transect_m)).alias("sub"),
        F.max("Distance").alias("maxd"))
    pair = F.col("Date").isNotNull() & F.col("Transect").isNotNull()
    effort = per_visit.groupBy(*keys).agg(
        F.sum("n").alias("rows"),
        F.count_distinct("Date").alias("survey_dates"),
        F.count_if(pair).alias("transect_visits"),
        F.count_if(pair & F.coalesce(F.col("sub"), F.lit(False))).alias("subsampled_visits"),
        F.sum(F.when(pair, F.col("maxd"))).alias("metres_surveyed"))
    species = (raw.where(F.col("Amount") > F.lit(0))
                  .groupBy(*keys).agg(F.count_distinct(clean_name("Classcode")).alias("sr")))
    j = _null_safe_join(effort, species, keys, "left")
    return j.select(
        "state", F.col("Site").alias("site_name"), F.col("Year").alias("year"), "rows",
        "survey_dates", "transect_visits", "subsampled_visits", "metres_surveyed",
        F.coalesce("sr", F.lit(0).cast("bigint")).alias("species_recorded"))


def site_survey_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsurveyed years between each site's first and last survey."""
    raw = raw_union(spark, data_dir).where(F.col("Site").isNotNull())
    per_year = raw.groupBy("state", "Site", "Year").agg(F.count(F.lit(1)).alias("n"))
    agg = per_year.groupBy("state", "Site").agg(
        F.min("Year").alias("first_year"), F.max("Year").alias("last_year"),
        F.count("Year").alias("years_surveyed"),
        F.collect_list("Year").alias("_years"))
    span = F.sequence(F.col("first_year"), F.col("last_year"))
    missing = F.coalesce(F.array_except(span, F.col("_years")),
                         F.array().cast("array<bigint>"))
    return agg.select(
        "state", F.col("Site").alias("site_name"), "first_year", "last_year",
        "years_surveyed", missing.alias("missing_years"),
        F.size(missing).cast("bigint").alias("gap_count"))


def survey_coverage_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites, visits, rows, species and newly added sites per state and year."""
    raw = raw_union(spark, data_dir)
    present_species = F.when(F.col("Amount") > F.lit(0), clean_name("Classcode"))
    cov = raw.groupBy("state", "Year").agg(
        F.count_distinct("Site").alias("sites"),
        F.count_distinct("Site", "Date").alias("site_visits"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(present_species).alias("species"))
    first = (raw.where(F.col("Site").isNotNull())
                .groupBy("state", "Site").agg(F.min("Year").alias("Year"))
                .groupBy("state", "Year").agg(F.count(F.lit(1)).alias("new_sites")))
    j = _null_safe_join(cov, first, ["state", "Year"], "left")
    return j.select("state", F.col("Year").alias("year"), "sites", "site_visits", "rows",
                    "species", F.coalesce("new_sites", F.lit(0).cast("bigint")).alias("new_sites"))


def west_coast_site_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site reference for all states and years, identity by name and state."""
    raw = raw_union(spark, data_dir)
    agg = raw.groupBy("state", F.col("Site").alias("site_name")).agg(
        exact_mean("Latitude", 6, COORD_SCALE, COORD_INTEGER_DIGITS).alias("latitude"),
        exact_mean("Longitude", 6, COORD_SCALE, COORD_INTEGER_DIGITS).alias("longitude"),
        F.min("Year").alias("first_survey_year"), F.max("Year").alias("last_survey_year"),
        F.count_distinct("Year").alias("years_surveyed"))
    return agg.withColumn("ca_region", ca_region("state", "latitude"))

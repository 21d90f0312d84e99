"""Landing-zone jobs: parse delivered survey CSV files, report rejects, track
file versions and upsert the latest version of each file into the raw tables.

A path is one survey file; a later delivery of the same path is a corrected
version that replaces every row of the earlier ones. Deliveries are
at-least-once, so a delivery id can arrive twice as identical copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions import normalize_name
from tidepool.operators.nearest import nearest_places
from tidepool.plans.audits import west_coast_site_registry
from tidepool.plans.density import mart_location
from tidepool.protocol import RAW_COLUMNS, STATE_TABLES
from tidepool.sources import landed
from tidepool.sources.tables import (
    intermediate_table,
    publish_raw_tables,
    publish_table,
    raw_union,
    read_source,
    read_table,
    table_path,
    union_sources,
)

MERGED_COLUMNS = ["state", "path", *RAW_COLUMNS]


def read_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(landed.LANDED_SCHEMA).parquet(table_path(data_dir, "landed_files"))


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.parse_landed(landed.distinct_deliveries(read_landed(spark, data_dir)))


def store_quarantine(classified: DataFrame, location: str) -> None:
    """Store the rejected lines (with their reason) for the survey team."""
    publish_table(landed.rejected_rows(classified), location)


def quarantine_location(spark: SparkSession, table_root: str | None, data_dir: str) -> str:
    return mart_location(spark, table_root, "landed_quarantine", data_dir)


def parse_and_store(spark: SparkSession, deliveries: DataFrame, location: str,
                    quarantine: str) -> DataFrame:
    """Parse distinct deliveries once, store every classified line at
    ``location`` (cutting the parse out of later lineage), store the rejected
    lines at ``quarantine`` and return the stored classified lines."""
    classified = landed.parse_landed(deliveries)
    publish_table(classified, location)
    stored = read_table(spark, location, classified.schema)
    store_quarantine(stored, quarantine)
    return stored


def landed_csv_parse(spark: SparkSession, data_dir: str,
                     table_root: str | None = None) -> DataFrame:
    """Typed raw observation rows of every accepted line of every delivery.

    The lines are parsed once and stored; rejected lines and files are
    stored, with their reason, as the landing quarantine table.
    """
    stored = parse_and_store(
        spark, landed.distinct_deliveries(read_landed(spark, data_dir)),
        mart_location(spark, table_root, "landed_lines", data_dir),
        quarantine_location(spark, table_root, data_dir))
    return landed.accepted_rows(stored).select(*landed.PARSED_COLUMNS)


def landed_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected landed line with its reason and first failing column."""
    return landed.rejected_rows(_classified(spark, data_dir))


def landed_file_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery: header usable and in standard order, BOM, CRLF, line counts."""
    lines = landed.split_lines(landed.distinct_deliveries(read_landed(spark, data_dir)))
    verdicts = landed.classify_lines(lines).groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("reason").isNull()).alias("accepted_lines"))
    files = lines.where(F.col("is_header")).select(
        "delivery_id", "path", "header_ok", "standard_order", "has_bom", "crlf")
    j = files.join(verdicts, on="delivery_id", how="left")
    return j.select(
        "delivery_id", "path", "header_ok", "standard_order", "has_bom", "crlf",
        F.coalesce("data_lines", F.lit(0).cast("bigint")).alias("data_lines"),
        F.coalesce("accepted_lines", F.lit(0).cast("bigint")).alias("accepted_lines"))


def landed_file_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per path: deliveries, distinct versions, arrival span and the applied version."""
    lf = read_landed(spark, data_dir).select("path", "delivery_id", "received_at")
    agg = lf.groupBy("path").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("delivery_id").alias("versions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.max(F.struct("received_at", "delivery_id")).alias("_v"))
    return agg.select(
        "path", "deliveries", "versions", "first_received_at", "last_received_at",
        F.col("_v.delivery_id").alias("latest_delivery_id"),
        (F.col("versions") - F.lit(1)).alias("superseded"))


def utc_date(ts: str) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000))
    return F.date_from_unix_date(days.cast("int"))


def late_upload_report(spark: SparkSession, data_dir: str, threshold_days: int = 90) -> DataFrame:
    """Deliveries whose newest survey date is more than ``threshold_days`` before arrival."""
    rows = landed.accepted_rows(_classified(spark, data_dir)).where(F.col("Date").isNotNull())
    per = rows.groupBy("delivery_id", "path", "state", "received_at").agg(
        F.max(F.col("Date").cast("date")).alias("latest_survey_date"))
    lag = F.datediff(utc_date("received_at"), F.col("latest_survey_date")).cast("bigint")
    return (per.withColumn("lag_days", lag)
               .where(F.col("lag_days") > F.lit(threshold_days))
               .select("delivery_id", "path", "state", "received_at", "latest_survey_date",
                       "lag_days"))


def latest_accepted(landed_df: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Accepted rows of the version each path resolves to, tagged with the
    target state taken from the path (rows of unknown targets are dropped).

    ``classified`` may hold the already parsed lines of those versions."""
    if classified is None:
        classified = landed.parse_landed(landed.latest_deliveries(landed_df))
    rows = landed.accepted_rows(classified)
    return (rows.withColumn("state", landed.target_state("path"))
                .where(F.col("state").isNotNull()))


def survey_upload_history(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Every accepted line of every version of each landed file, with the time the version was in force.

    A version holds from its arrival (``valid_from``) until the path's next one arrives
    (``valid_to``, NULL for the last), even if that one has no accepted line. So the rows in force
    at a time are those that a merge of the deliveries up to then would have given. The
    history is stored, replacing the previous one.
    """
    deliveries = read_landed(spark, data_dir)
    stored = parse_and_store(
        spark, landed.distinct_deliveries(deliveries), mart_location(spark, table_root, "landed_lines", data_dir),
        quarantine_location(spark, table_root, data_dir))
    # Only ids and times are sorted by path; the lines join them by delivery.
    following = Window.partitionBy("path").orderBy("received_at", "delivery_id")
    versions = deliveries.select("path", "delivery_id", "received_at").distinct().select(
        "delivery_id", F.col("received_at").alias("valid_from"), F.lead("received_at").over(following).alias("valid_to"))
    rows = landed.accepted_rows(stored).withColumn("state", landed.target_state("path")).where(F.col("state").isNotNull())
    history = rows.join(versions, "delivery_id").select(
        "state", "path", "delivery_id", "line_number", "valid_from", "valid_to", *RAW_COLUMNS)
    location = mart_location(spark, table_root, "survey_upload_history", data_dir)
    publish_table(history, location)
    return read_table(spark, location, history.schema)


def _unknown_site_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = latest_accepted(read_landed(spark, data_dir)).where(F.col("Site").isNotNull())
    known = raw_union(spark, data_dir).select("state", "Site").where(F.col("Site").isNotNull())
    return rows.join(known.distinct(), on=["state", "Site"], how="left_anti")


def landed_unknown_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site names in the applied landed files that their target table never saw."""
    return _unknown_site_rows(spark, data_dir).groupBy("state", F.col("Site").alias("site_name")).agg(
        F.count_distinct("path").alias("paths"), F.count(F.lit(1)).alias("row_count"))


def uploaded_site_matches(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """The closest known site of each unknown site name in the applied landed files, as a stored table.

    A name few letters apart from a site close by is likely misspelt; many letters apart and
    close by, the site was renamed; far from all others, it is new.
    """
    placed = F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull()
    unknown = _unknown_site_rows(spark, data_dir).groupBy("state", F.col("Site").alias("site_name")).agg(
        F.avg(F.when(placed, F.col("Latitude"))).alias("latitude"), F.avg(F.when(placed, F.col("Longitude"))).alias("longitude"))
    known = west_coast_site_registry(spark, data_dir).withColumnRenamed("site_name", "nearest_site")
    # Read again by both joins: parsing the uploads is by far the largest part.
    location = mart_location(spark, table_root, "uploaded_site_matches", data_dir)
    with intermediate_table(unknown) as names, intermediate_table(known) as registry:
        nearest = nearest_places(names, registry, "state", "site_name", "nearest_site")
        years = registry.select("state", "nearest_site", "last_survey_year")
        found = nearest.join(years.hint("merge"), ["state", "nearest_site"])
        apart = F.levenshtein(normalize_name("site_name"), normalize_name("nearest_site")).cast("bigint")
        matches = names.join(found, ["state", "site_name"], "left").select(
            "state", "site_name", "latitude", "longitude", "nearest_site", "distance_m", "last_survey_year",
            apart.alias("letters_apart"))
        publish_table(matches, location)
    return read_table(spark, location, matches.schema)


def upsert_landed(existing: DataFrame, landed_df: DataFrame,
                  classified: DataFrame | None = None) -> DataFrame:
    """Merge landed files into raw rows carrying (state, path, raw columns...).

    Every row of a path that the landed files resolve (rows already loaded
    from an earlier version included) is replaced by the accepted rows of the
    path's latest delivery, even when it has none. Rows without a path (the
    original exports) and rows of other paths are kept as they are, repeats
    included, so running the merge again on its own output changes nothing.
    """
    latest = latest_accepted(landed_df, classified).select(*MERGED_COLUMNS)
    resolved = landed_df.select("path").where(F.col("path").isNotNull()).distinct()
    # Rows without a path can never be replaced, so they skip the join (and
    # its shuffle) altogether.
    original = existing.where(F.col("path").isNull())
    landed_before = existing.where(F.col("path").isNotNull()).join(
        resolved, on="path", how="left_anti")
    return (original.select(*MERGED_COLUMNS)
            .unionByName(landed_before.select(*MERGED_COLUMNS))
            .unionByName(latest))


def existing_raw(spark: SparkSession, data_dir: str, states=tuple(STATE_TABLES)) -> DataFrame:
    """The raw tables with state and landing path.

    Tables that an earlier merge stored tell which file a row came from; the rows of all
    others have no path.
    """
    tables = {state: read_source(spark, table_path(data_dir, STATE_TABLES[state]), extra="path") for state in states}
    return union_sources(tables, "state").select(*MERGED_COLUMNS)


def merge_uploads(spark: SparkSession, data_dir: str, table_root: str | None = None) -> str:
    """Upsert the landed files into the raw tables and store the three merged tables.

    Returns their folder, which any job takes as its data folder. The tables are stored
    together under ``merged_tables``, each with a ``path`` column besides the raw ones, and
    switch only once all are written. The rejected lines of the applied deliveries are
    stored as the landing quarantine.
    """
    landed_df = read_landed(spark, data_dir)
    applied = parse_and_store(
        spark, landed.latest_deliveries(landed_df),
        mart_location(spark, table_root, "landed_applied_lines", data_dir),
        quarantine_location(spark, table_root, data_dir))
    # One merge for each state, so that no table is read for the others.
    merged = {state: upsert_landed(existing_raw(spark, data_dir, (state,)), landed_df, applied)
              .where(F.col("state") == F.lit(state)).select("path", *RAW_COLUMNS) for state in STATE_TABLES}
    return publish_raw_tables(merged, mart_location(spark, table_root, "merged_tables", data_dir))


def landed_upload_merge(spark: SparkSession, data_dir: str,
                        table_root: str | None = None) -> DataFrame:
    """Upsert the landed files into the three raw tables and return the merged rows."""
    return existing_raw(spark, merge_uploads(spark, data_dir, table_root))

"""Structured Streaming ingestion of landed survey files.

Landed deliveries are read as a stream and applied in micro-batches with
``foreachBatch``. Each batch appends to a merge-on-read store:

``<root>/log/batch=<id>/attempt=<a>/``
    accepted rows of the deliveries that became the current version of their
    path in that batch (state, path, delivery_id, raw columns);
``<root>/quarantine/batch=<id>/attempt=<a>/``
    the lines ingestion rejected, with their reason;
``<root>/versions/batch=<id>/attempt=<a>/``
    every delivery seen in the batch (path, delivery_id, received_at). It is
    written last and is the batch's commit record.

The raw tables are the original rows plus, for every path, the logged rows of
its current version: greatest ``received_at``, ties by greatest delivery id,
over all committed versions. That resolution is done on read, so the end
state does not depend on arrival order: an older delivery arriving late
never wins, a repeated delivery id is skipped, and a late delivery of an
unseen path is applied normally.

Restarts: Spark's checkpoint tracks which input was consumed. A batch that
is replayed after a failure finds its commit record and does nothing again;
a batch that failed before committing left only files that no commit record
points to, which readers ignore. Nothing is ever deleted.

After each committed batch, optional refresh callbacks receive the store and
the keys the batch changed, so stored marts can be updated incrementally.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tidepool.plans.landing import MERGED_COLUMNS, existing_raw
from tidepool.protocol import RAW_COLUMNS, RAW_SCHEMA, STATE_TABLES
from tidepool.sources import landed
from tidepool.sources.tables import (
    _fs,
    _read_text,
    _write_text,
    publish_raw_tables,
    publish_table,
    read_table,
    table_exists,
    work_dir,
)

_PARTS = [StructField("batch", LongType()), StructField("attempt", StringType())]
VERSION_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("delivery_id", LongType()),
    StructField("received_at", TimestampType()),
    *_PARTS,
])
LOG_SCHEMA = StructType([
    StructField("state", StringType()),
    StructField("path", StringType()),
    StructField("delivery_id", LongType()),
    *RAW_SCHEMA.fields,
    *_PARTS,
])
QUARANTINE_SCHEMA = StructType([
    StructField("delivery_id", LongType()),
    StructField("path", StringType()),
    StructField("line_number", LongType()),
    StructField("reason", StringType()),
    StructField("column_name", StringType()),
    StructField("line", StringType()),
    *_PARTS,
])

Refresh = Callable[["LandedStore", DataFrame], None]

#: Parts that the original rows are stored in, by site; a refresh reads those of the changed sites.
SITE_PARTS = 64


def site_part() -> Column:
    """The part that a row's site belongs to."""
    return F.pmod(F.xxhash64("state", "Site"), F.lit(SITE_PARTS)).cast("int")


def parted_by_site(spark: SparkSession, base: DataFrame, location: str) -> DataFrame:
    """``base`` stored at ``location`` with a folder for each part, unless it already is."""
    rows = base.withColumn("part", site_part())
    if not table_exists(spark, location):
        # A part is dealt over several tasks, since one site may hold many of the rows.
        spread = F.pmod(F.xxhash64(*RAW_COLUMNS), F.lit(8))
        publish_table(rows.repartition(F.col("part"), spread), location, ["part"])
    return read_table(spark, location, rows.schema)


def stream_root(spark: SparkSession, name: str, source: str) -> str:
    """A stable folder under the shared working folder for one stream of one source."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{work_dir(spark)}/streams/{name}-{digest}"


class LandedStore:
    """The merge-on-read store of applied landed deliveries under ``root``."""

    def __init__(self, spark: SparkSession, root: str, base: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    # -- folders ----------------------------------------------------------
    def _dir(self, kind: str) -> str:
        return f"{self.root}/{kind}"

    def _exists(self, path: str) -> bool:
        fs, p = _fs(self.spark, path)
        return bool(fs.exists(p))

    def _read(self, kind: str, schema: StructType) -> DataFrame:
        folder = self._dir(kind)
        if not self._exists(folder):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", folder).parquet(folder)

    # -- committed state --------------------------------------------------
    def versions(self, before: int | None = None) -> DataFrame:
        v = self._read("versions", VERSION_SCHEMA)
        return v if before is None else v.where(F.col("batch") < F.lit(before))

    def committed(self, batch_id: int) -> bool:
        fs, p = _fs(self.spark, f"{self._dir('versions')}/batch={batch_id}")
        if not fs.exists(p):
            return False
        # Spark makes an attempt's folder when its write starts and marks it when all files are there.
        return any(self._exists(f"{s.getPath().toString()}/_SUCCESS") for s in fs.listStatus(p)
                   if s.getPath().getName().startswith("attempt="))

    def refreshed(self, batch_id: int) -> bool:
        """Whether everything that depends on the store was refreshed after this batch."""
        return self._exists(f"{self._dir('refreshed')}/{batch_id}")

    def mark_refreshed(self, batch_id: int) -> None:
        fs, p = _fs(self.spark, f"{self._dir('refreshed')}/{batch_id}")
        fs.mkdirs(p)

    def current_versions(self, before: int | None = None) -> DataFrame:
        """Per path, the (delivery_id, batch, attempt) that the store resolves to."""
        v = self.versions(before)
        best = v.groupBy("path").agg(
            F.max(F.struct("received_at", "delivery_id", "batch", "attempt")).alias("_v"))
        return best.select("path", "_v.delivery_id", "_v.batch", "_v.attempt")

    def current_rows(self, before: int | None = None) -> DataFrame:
        """Logged rows of every path's current version (state, path, raw columns)."""
        log = self._read("log", LOG_SCHEMA)
        if before is not None:
            log = log.where(F.col("batch") < F.lit(before))
        cur = self.current_versions(before)
        rows = log.join(cur, on=["path", "delivery_id", "batch", "attempt"], how="left_semi")
        return rows.select(*MERGED_COLUMNS)

    def merged(self, changed: DataFrame | None = None) -> DataFrame:
        """The raw tables as merged: original rows plus current landed rows.

        With ``changed`` (state, Site), only parts with these sites need be right: original rows
        of other parts are not read if the store's base is parted by site.
        """
        base, rows = self.base, self.current_rows()
        if changed is not None and "part" in base.columns:
            parts = [r.part for r in changed.select(site_part().alias("part")).distinct().collect()]
            base, rows = base.where(F.col("part").isin(parts)), rows.where(site_part().isin(parts))
        return base.select(*MERGED_COLUMNS).unionByName(rows)

    def merged_sources(self, changed: DataFrame | None = None) -> dict[str, DataFrame]:
        m = self.merged(changed)
        return {s: m.where(F.col("state") == F.lit(s)).select(*RAW_COLUMNS) for s in STATE_TABLES}

    def follows(self, base_id: str) -> bool:
        """Whether the marts beside this store were last built over these original tables."""
        return _read_text(self.spark, f"{self.root}/_BASE") == base_id

    def mark_base(self, base_id: str) -> None:
        _write_text(self.spark, f"{self.root}/_BASE", base_id)

    def snapshot(self, location: str) -> str:
        """Store the merged raw tables at ``location``; returns their folder.

        Any job takes it as its data folder, and reads no longer resolve versions.
        """
        merged = self.merged()
        return publish_raw_tables({s: merged.where(F.col("state") == F.lit(s)).select("path", *RAW_COLUMNS)
                                   for s in STATE_TABLES}, location)

    def quarantine(self) -> DataFrame:
        q = self._read("quarantine", QUARANTINE_SCHEMA)
        commits = self.versions().select("batch", "attempt").distinct()
        return q.join(commits, on=["batch", "attempt"], how="left_semi").select(
            *landed.QUARANTINE_COLUMNS)

    # -- applying a batch -------------------------------------------------
    def apply(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        """Apply one micro-batch of deliveries; returns the changed rows' keys
        (state, Site, Year) or None when the batch was already committed."""
        if self.committed(batch_id):
            return None
        attempt = f"a{uuid.uuid4().hex}"
        spark = batch.sparkSession
        fresh = landed.distinct_deliveries(batch).join(
            self.versions(batch_id).select("delivery_id"), on="delivery_id", how="left_anti")
        fresh = fresh.persist()
        try:
            seen = fresh.select("path", "delivery_id", "received_at")
            previous = self.current_versions(batch_id)
            # Deliveries of this batch that beat every committed version of their path.
            prev_v = self.versions(batch_id).groupBy("path").agg(
                F.max(F.struct("received_at", "delivery_id")).alias("_p"))
            in_batch = seen.groupBy("path").agg(
                F.max(F.struct("received_at", "delivery_id")).alias("_b"))
            winners = (in_batch.join(prev_v, on="path", how="left")
                       .where(F.col("_p").isNull() | (F.col("_b") > F.col("_p")))
                       .select("path", F.col("_b.delivery_id").alias("delivery_id")))
            applied = fresh.join(winners, on=["path", "delivery_id"], how="left_semi")
            classified = landed.parse_landed(applied).persist()
            try:
                rows = (landed.accepted_rows(classified)
                        .withColumn("state", landed.target_state("path"))
                        .where(F.col("state").isNotNull())
                        .select("state", "path", "delivery_id", *RAW_COLUMNS))
                where = f"batch={batch_id}/attempt={attempt}"
                rows.write.mode("errorifexists").parquet(f"{self._dir('log')}/{where}")
                landed.rejected_rows(classified).write.mode("errorifexists").parquet(
                    f"{self._dir('quarantine')}/{where}")
                # Rows that this batch replaces: the previous current version of
                # every path that has a new winner.
                log = self._read("log", LOG_SCHEMA).where(F.col("batch") < F.lit(batch_id))
                replaced = (log.join(previous, on=["path", "delivery_id", "batch", "attempt"],
                                     how="left_semi")
                               .join(winners.select("path"), on="path", how="left_semi"))
                written = self.spark.read.parquet(f"{self._dir('log')}/{where}")
                changed = (written.select("state", "Site", "Year")
                           .unionByName(replaced.select("state", "Site", "Year"))
                           .distinct())
                seen.write.mode("errorifexists").parquet(f"{self._dir('versions')}/{where}")
                return changed
            finally:
                classified.unpersist()
        finally:
            fresh.unpersist()


def run_landed_stream(spark: SparkSession, source: str, root: str, base: DataFrame,
                      refreshers: list[Refresh] | None = None,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> LandedStore:
    """Stream the landed files under ``source`` into the store at ``root``.

    With ``available_now`` the query processes everything available and
    stops; otherwise it keeps running and the caller owns the returned query
    through ``store.query``.
    """
    store = LandedStore(spark, root, base)
    refreshers = refreshers or []

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        changed = store.apply(batch, batch_id)
        if changed is None:
            if store.refreshed(batch_id):
                return
            # The run stopped between the batch and its refreshes: refresh every site.
            changed = store.merged().select("state", "Site", "Year").distinct()
        for refresh in refreshers:
            refresh(store, changed)
        store.mark_refreshed(batch_id)

    reader = spark.readStream.schema(landed.LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p = _fs(spark, source)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        # A single landed file: watch its folder, matching that file name only.
        reader = reader.option("pathGlobFilter", p.getName())
        source = p.getParent().toString()
    stream = reader.parquet(source)
    writer = (stream.writeStream.foreachBatch(on_batch)
              .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint"))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    else:
        query = writer.start()
    store.query = query
    return store


def base_from(spark: SparkSession, data_dir: str, states=tuple(STATE_TABLES)) -> DataFrame:
    """The original raw tables of ``data_dir`` as store base rows (no path)."""
    return existing_raw(spark, data_dir, states)

"""Raw-table readers and stored-table writers.

Raw survey tables are read with the declared raw schema, so a file whose
columns drift in type fails loudly instead of being silently re-typed.

Stored tables (the marts) live under a root folder. Every full write goes to a
fresh version folder and becomes visible only when a small pointer file is
switched to it, so readers never see a half-written table and a failed
refresh leaves the previous version in place. Replacing part of a table writes
a new version as well, from the rows that stay and the new ones.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.protocol import RAW_COLUMNS, RAW_SCHEMA, STATE_TABLES

_POINTER = "_CURRENT"


# ---------------------------------------------------------------------------
# Raw sources
# ---------------------------------------------------------------------------

def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, path: str, schema=RAW_SCHEMA, extra: str | None = None) -> DataFrame:
    """Read a raw observation table with the declared raw schema.

    Columns bind by name. A file whose column types differ from the schema
    fails the read rather than being coerced. ``extra`` names a text column that comes
    along, NULL where the table lacks it.
    """
    df = spark.read.parquet(path)
    actual = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        if field.name not in actual:
            raise ValueError(f"{path}: missing raw column {field.name!r}")
        if actual[field.name] != field.dataType:
            raise ValueError(
                f"{path}: column {field.name!r} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    more = [] if extra is None else [F.col(extra) if extra in actual else F.lit(None).cast("string").alias(extra)]
    return df.select(*[F.col(f.name) for f in schema.fields], *more)


def read_state_sources(spark: SparkSession, data_dir: str,
                       states=tuple(STATE_TABLES)) -> dict[str, DataFrame]:
    """The raw table of each state, keyed by state code."""
    return {s: read_source(spark, table_path(data_dir, STATE_TABLES[s])) for s in states}


def union_sources(frames: dict[str, DataFrame], tag_col: str = "state") -> DataFrame:
    """Stack per-source frames by column name, tagging each row with its source."""
    tagged = [df.withColumn(tag_col, F.lit(tag)) for tag, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b), tagged)


def raw_union(spark: SparkSession, data_dir: str, states=tuple(STATE_TABLES)) -> DataFrame:
    """All raw rows of the states with a leading ``state`` tag."""
    stacked = union_sources(read_state_sources(spark, data_dir, states))
    return stacked.select("state", *RAW_COLUMNS)


def publish_raw_tables(tables: dict[str, DataFrame], location: str) -> str:
    """Store raw tables by state code together, fully replacing those at ``location``.

    Returns the folder that now holds them under the names every job reads, so any job
    takes it as its data folder. The tables switch together once all are written; a
    failed write leaves the previous ones in place.
    """
    spark = next(iter(tables.values())).sparkSession
    folder = _new_version(location)
    write = lambda state: tables[state].write.mode("errorifexists").parquet(table_path(folder, STATE_TABLES[state]))
    # Side by side, since the tables differ much in size.
    with ThreadPoolExecutor(len(tables)) as pool:
        list(pool.map(write, tables))
    commit_version(spark, location, folder)
    return folder


def raw_tables_folder(spark: SparkSession, location: str) -> str:
    """The data folder of the raw tables last stored at ``location``; any other folder is its own."""
    return current_version(spark, location) or location


# ---------------------------------------------------------------------------
# Views
# ---------------------------------------------------------------------------

def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under ``name`` for SQL in this session without storing it."""
    df.createOrReplaceTempView(name)
    return df


# ---------------------------------------------------------------------------
# Working folder
# ---------------------------------------------------------------------------

def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    Taken from the session's ``spark.checkpoint.dir`` (or the checkpoint
    folder set on the context). Only a local session without one gets a fresh
    temporary folder; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="tidepool-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def default_table_root(spark: SparkSession) -> str:
    """Where stored tables go when the caller names no folder."""
    return f"{work_dir(spark)}/tables"


# ---------------------------------------------------------------------------
# Stored tables
# ---------------------------------------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(
            spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        return None if line is None else line.strip()
    finally:
        stream.close()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small file in one step: readers see the old text or the new one."""
    fresh = f"{path}.{uuid.uuid4().hex}"
    fs, p = _fs(spark, fresh)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename = getattr(hadoop, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    target = fs.makeQualified(hadoop.Path(path))
    context = hadoop.FileContext.getFileContext(target.toUri(), spark._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(p), target, how)


def current_version(spark: SparkSession, location: str) -> str | None:
    """Folder of the current version of the stored table at ``location``."""
    name = _read_text(spark, f"{location.rstrip('/')}/{_POINTER}")
    return None if not name else f"{location.rstrip('/')}/{name}"


def _new_version(location: str) -> str:
    return f"{location.rstrip('/')}/v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, location: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new, not yet visible version; returns its folder."""
    folder = _new_version(location)
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(folder)
    return folder


def commit_version(spark: SparkSession, location: str, folder: str) -> None:
    """Make a written version the current one."""
    _write_text(spark, f"{location.rstrip('/')}/{_POINTER}", os.path.basename(folder))


def publish_table(df: DataFrame, location: str,
                  partition_by: list[str] | None = None) -> str:
    """Store ``df`` at ``location``, fully replacing the previous content.

    The new rows are written to a fresh version folder first; the table
    switches to them only after the write succeeded.
    """
    folder = write_version(df, location, partition_by)
    commit_version(df.sparkSession, location, folder)
    return folder


def read_table(spark: SparkSession, location: str, schema=None) -> DataFrame:
    """Read the current version of a stored table.

    With ``schema``, columns come back in its order and types (partition
    columns included, which parquet otherwise returns last with inferred types).
    """
    folder = current_version(spark, location)
    if folder is None:
        raise FileNotFoundError(f"no stored table at {location}")
    if schema is None:
        return spark.read.parquet(folder)
    return spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())


@contextmanager
def intermediate_table(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` stored in the shared working folder for the length of a ``with`` block.

    Everything built on it must be written before the block ends: the files, which this
    call made, then go.
    """
    spark = df.sparkSession
    folder = f"{work_dir(spark)}/intermediate/{uuid.uuid4().hex}"
    try:
        df.write.mode("errorifexists").parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        fs, path = _fs(spark, folder)
        fs.delete(path, True)


def table_exists(spark: SparkSession, location: str) -> bool:
    return current_version(spark, location) is not None


def replace_rows(df: DataFrame, location: str, replaced: Column, partition_by: list[str]) -> None:
    """Replace the stored rows for which ``replaced`` is true by ``df``; others stay.

    The result is a new version, so readers and a failed run keep the old one.
    """
    kept = read_table(df.sparkSession, location, df.schema).where(~F.coalesce(replaced, F.lit(False)))
    publish_table(kept.unionByName(df), location, partition_by)

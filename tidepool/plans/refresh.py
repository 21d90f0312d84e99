"""Whole-project refreshes: batch rebuild of every model, streamed ingestion
with mart refresh, and year backfills."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import diversity as div_ops
from tidepool.operators.changes import keys_join, table_changes
from tidepool.operators.occupancy import MART_SCHEMA as DENSITY_MART_SCHEMA
from tidepool.plans import density, diversity
from tidepool.plans.density import MART_PARTITION, mart_location
from tidepool.plans.landing import existing_raw, merge_uploads
from tidepool.protocol import DEFAULT_PROTOCOL, STATE_TABLES
from tidepool.sources.tables import (
    _fs,
    commit_version,
    publish_view,
    read_source,
    read_table,
    table_exists,
    table_path,
    write_version,
)
from tidepool.streaming.landed_stream import (
    LandedStore,
    base_from,
    parted_by_site,
    run_landed_stream,
    stream_root,
)
from tidepool.streaming.marts import BiodiversityMartRefresh, DensityMartRefresh


CHANGE_KEYS = ["state", "site_name", "year", "is_absence_record"]


def refresh_all_models(spark: SparkSession, data_dir: str,
                       table_root: str | None = None) -> DataFrame:
    """Rebuild every model from the raw tables: eight session views and two
    stored marts. Returns one row per model with its kind and row count.

    The marts are written as new, not yet visible versions; then every view model is
    evaluated once, all in one job. Only when all of that succeeded are both marts switched
    to their new versions and the views published, so a failing model leaves the previous
    marts in place and no table half-written. The density side starts from one stored table
    of visit profiles; the views themselves stay plain queries over the raw tables.
    """
    v = diversity.models(spark, data_dir, DEFAULT_PROTOCOL.diversity_year)
    regional = {
        "regional_observations_2025": v.regional_observations,
        "species_abundance_2025": v.species_abundance.select(*div_ops.ABUNDANCE_COLUMNS),
        "site_shannon_2025": v.site_shannon,
        "regional_sites_2025": v.regional_sites,
    }

    def density_views(d: density.DensityModels) -> dict[str, DataFrame]:
        return {"ca_observations": d.observations, "kelp_transect_density": d.transect_density,
                "kelp_transect_absences": d.transect_absences, "ca_site_registry": d.site_registry}

    with density.models_from_visits(density.ca_raw(spark, data_dir)) as m:
        tables = {
            "kelp_site_year_mart": (m.site_year_mart, MART_PARTITION),
            "biodiversity_mart_2025": (div_ops.order_sites(v.mart), None),
        }
        written = {}
        for name, (df, parts) in tables.items():
            location = mart_location(spark, table_root, name, data_dir)
            written[name] = (location, write_version(df, location, parts))
        counts = [_evaluated(df, name, "view") for name, df in (density_views(m) | regional).items()]
        counts += [_evaluated(spark.read.parquet(folder), name, "table") for name, (_, folder) in written.items()]
        summary = [(r.model, r.kind, r.row_count) for r in reduce(DataFrame.unionByName, counts).collect()]
    for name, (location, folder) in written.items():
        commit_version(spark, location, folder)
    for name, df in (density_views(density.models(spark, data_dir)) | regional).items():
        publish_view(df, name)
    return spark.createDataFrame(summary, "model string, kind string, row_count bigint")


def _evaluated(df: DataFrame, name: str, kind: str) -> DataFrame:
    """A model's row count; the digest beside it makes Spark compute every column."""
    return df.select(F.xxhash64(*df.columns).alias("digest")).agg(
        F.count(F.lit(1)).alias("row_count"), F.bit_xor("digest").alias("digest")).select(
        F.lit(name).alias("model"), F.lit(kind).alias("kind"), "row_count", "digest")


def upload_batch_refresh(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Apply the landed files to the raw tables, rebuild both marts and list every mart row that changed.

    The merged raw tables are stored (``landing.merge_uploads``). Both marts are rebuilt from
    them and stored under ``uploaded``, switching together once both are written. They are
    compared with the marts over the tables as they were; only sites with a changed row are
    built for that, since no other mart row can differ. A zero distance adds nothing to
    diversity here. Returns mart, state, site_name, year, is_absence_record and change
    ('added', 'removed' or 'changed'; coordinates alone do not count).
    """
    merged = merge_uploads(spark, data_dir, table_root)
    year = DEFAULT_PROTOCOL.diversity_year
    location = mart_location(spark, table_root, "uploaded", data_dir)
    with density.models_from_visits(density.ca_raw(spark, merged)) as m:
        new = {
            "kelp_site_year_mart": (m.site_year_mart, MART_PARTITION),
            "biodiversity_mart_2025": (div_ops.order_sites(diversity.models(spark, merged, year, on_zero="null").mart), None),
        }
        written = {name: write_version(df, f"{location}/{name}", parts) for name, (df, parts) in new.items()}
    for name, folder in written.items():
        commit_version(spark, f"{location}/{name}", folder)

    # Sites of the rows that the merge brought or took away.
    before, after = existing_raw(spark, data_dir), existing_raw(spark, merged)
    landed_rows = before.where(F.col("path").isNotNull()).unionByName(after.where(F.col("path").isNotNull()))
    touched = landed_rows.select("state", "Site").distinct()
    sources = {state: keys_join(read_source(spark, table_path(data_dir, table)), touched.where(F.col("state") == F.lit(state)),
                                [("Site", "Site")], "left_semi") for state, table in STATE_TABLES.items()}
    old = {
        "kelp_site_year_mart": density.DensityModels(sources["CA"]).site_year_mart,
        "biodiversity_mart_2025": diversity.DiversityModels(sources, year, on_zero="null").mart,
    }
    changes = []
    for name, (df, _) in new.items():
        own = touched.where(F.col("state") == F.lit("CA")) if name == "kelp_site_year_mart" else touched
        rebuilt = read_table(spark, f"{location}/{name}", df.schema)
        pairs = [("site_name", "Site")] + ([("state", "state")] if "state" in df.columns else [])
        versions = [keyed_mart(rows) for rows in (old[name], keys_join(rebuilt, own, pairs, "left_semi"))]
        changes.append(table_changes(*versions, CHANGE_KEYS, ("latitude", "longitude")).select(
            F.lit(name).alias("mart"), *CHANGE_KEYS, "change"))
    return reduce(DataFrame.unionByName, changes)


def keyed_mart(mart: DataFrame) -> DataFrame:
    """A mart's rows with the four columns that name a row of either mart."""
    if "survey_year" in mart.columns:
        return mart.withColumnRenamed("survey_year", "year").withColumn("state", F.lit("CA"))
    return mart.withColumns({"is_absence_record": F.lit(None).cast("boolean"), "year": F.col("year").cast("bigint")})


def _source_key(data_dir: str) -> str:
    return os.path.abspath(data_dir) if "://" not in data_dir else data_dir


def table_id(spark: SparkSession, data_dir: str, states=tuple(STATE_TABLES)) -> str:
    """A digest of the raw tables' files, their sizes and times: it changes when a table is replaced."""
    files = []
    for state in states:
        fs, path = _fs(spark, table_path(data_dir, STATE_TABLES[state]))
        for f in fs.listStatus(path):
            files.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(files)).encode()).hexdigest()


def _follow_base(store: LandedStore, location: str, base_id: str,
                 build: Callable[[LandedStore], None]) -> None:
    """Build a streamed mart in full when there is none, or the original tables have changed."""
    if not (table_exists(store.spark, location) and store.follows(base_id)):
        build(store)
        store.mark_base(base_id)


def landed_upload_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed files into the raw tables (checkpointed, restartable),
    store a snapshot of the three merged tables and return its rows: state,
    path (NULL for original rows) and the raw columns."""
    source = table_path(data_dir, "landed_files")
    root = stream_root(spark, "landed", _source_key(source))
    store = run_landed_stream(spark, source, root, base_from(spark, data_dir))
    return existing_raw(spark, store.snapshot(f"{root}/raw_tables"))


def kelp_mart_stream_refresh(spark: SparkSession, data_dir: str,
                             table_root: str | None = None) -> DataFrame:
    """Stream the landed files and keep the stored density mart current;
    returns the mart once everything available has been applied."""
    source = table_path(data_dir, "landed_files")
    key = _source_key(source)
    root = stream_root(spark, "kelp-mart", key)
    location = f"{root}/kelp_site_year_mart" if table_root is None else \
        mart_location(spark, table_root, "kelp_site_year_mart_streamed")
    refresh = DensityMartRefresh(location)
    base_id = table_id(spark, data_dir, ("CA",))
    base = parted_by_site(spark, base_from(spark, data_dir, ("CA",)), f"{root}/base-{base_id}")
    _follow_base(LandedStore(spark, root, base), location, base_id,
                 lambda store: refresh.full(store.merged_sources()["CA"]))
    run_landed_stream(spark, source, root, base, [refresh])
    return read_table(spark, location, DENSITY_MART_SCHEMA)


def biodiversity_mart_stream_refresh(spark: SparkSession, data_dir: str,
                                     table_root: str | None = None) -> DataFrame:
    """Stream the landed files and keep the stored 2025 diversity mart current;
    returns the mart, ordered by state and site, once everything available has
    been applied."""
    source = table_path(data_dir, "landed_files")
    root = stream_root(spark, "biodiversity-mart", _source_key(source))
    location = f"{root}/biodiversity_mart_2025" if table_root is None else \
        mart_location(spark, table_root, "biodiversity_mart_2025_streamed")
    refresh = BiodiversityMartRefresh(location, 2025)
    base_id = table_id(spark, data_dir)
    base = parted_by_site(spark, base_from(spark, data_dir), f"{root}/base-{base_id}")
    _follow_base(LandedStore(spark, root, base), location, base_id,
                 lambda store: refresh.full(store.merged_sources()))
    run_landed_stream(spark, source, root, base, [refresh])
    return div_ops.order_sites(read_table(spark, location).select(*div_ops.MART_COLUMNS))

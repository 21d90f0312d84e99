"""Streamed ingestion: same end state as the batch upsert, whatever the arrival
order, across a stop and restart, with the marts refreshed incrementally."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, spark_rows
from tidepool.plans import landing
from tidepool.plans.density import DensityModels
from tidepool.plans.diversity import DiversityModels
from tidepool.streaming.landed_stream import base_from, parted_by_site, run_landed_stream
from tidepool.streaming.marts import BiodiversityMartRefresh, DensityMartRefresh
from tidepool.sources.tables import read_state_sources, read_table
from tidepool.operators.occupancy import MART_COLUMNS as DENSITY_COLUMNS
from tidepool.operators.diversity import MART_COLUMNS as DIVERSITY_COLUMNS


def _write_arrivals(table, folder, order, start, stop, chunk):
    for n, i in enumerate(range(start, stop, chunk)):
        part = table.take(order[i:i + chunk])
        pq.write_table(part, os.path.join(folder, f"arrival-{start + n * chunk:06d}.parquet"))


@pytest.fixture(scope="module")
def streamed(spark, sf_dir, tmp_path_factory):
    """Stream the landed files in a shuffled order, stopping half way."""
    import random

    table = pq.read_table(os.path.join(sf_dir, "landed_files.parquet"))
    order = list(range(table.num_rows))
    random.Random(7).shuffle(order)
    landing_dir = str(tmp_path_factory.mktemp("landing"))
    root = str(tmp_path_factory.mktemp("stream"))
    half = table.num_rows // 2
    chunk = 40
    density_loc = os.path.join(root, "marts", "density")
    diversity_loc = os.path.join(root, "marts", "diversity")
    dens = DensityMartRefresh(density_loc)
    div = BiodiversityMartRefresh(diversity_loc, 2025)
    dens.full(read_state_sources(spark, sf_dir)["CA"])
    div.full(read_state_sources(spark, sf_dir))
    base = parted_by_site(spark, base_from(spark, sf_dir), os.path.join(root, "base"))
    _write_arrivals(table, landing_dir, order, 0, half, chunk)
    run_landed_stream(spark, landing_dir, root, base, [dens, div], max_files_per_trigger=2)
    _write_arrivals(table, landing_dir, order, half, table.num_rows, chunk)
    store = run_landed_stream(spark, landing_dir, root, base, [dens, div],
                              max_files_per_trigger=2)
    store.landing_dir = landing_dir
    return store, density_loc, diversity_loc


def test_stream_matches_batch_upsert(spark, sf_dir, streamed):
    store, _, _ = streamed
    batch = landing.upsert_landed(landing.existing_raw(spark, sf_dir),
                                  landing.read_landed(spark, sf_dir))
    assert_same_rows(spark_rows(store.merged()), spark_rows(batch))


def test_restart_applies_nothing_twice(spark, streamed):
    store, _, _ = streamed
    before = store.merged().count()
    versions = store.versions()
    assert versions.count() == versions.select("delivery_id").distinct().count()
    landing_dir = streamed[0].landing_dir
    again = run_landed_stream(spark, landing_dir, store.root, store.base, max_files_per_trigger=2)
    assert again.versions().count() == versions.count()
    assert again.merged().count() == before


def test_density_mart_refreshed(spark, streamed):
    store, density_loc, _ = streamed
    want = DensityModels(store.merged_sources()["CA"]).site_year_mart
    got = read_table(spark, density_loc).select(*DENSITY_COLUMNS)
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_diversity_mart_refreshed(spark, streamed):
    store, _, diversity_loc = streamed
    want = DiversityModels(store.merged_sources(), 2025, on_zero="null").mart
    got = read_table(spark, diversity_loc).select(*DIVERSITY_COLUMNS)
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_refresh_reads_only_parts_with_changed_sites(spark, streamed):
    store, _, _ = streamed
    site = store.base.where("state = 'CA' and Site is not null").select("state", "Site").limit(1)
    name = site.first().Site
    part = store.merged(site)
    assert_same_rows(spark_rows(part.where(part.Site == name)), spark_rows(store.merged().where(part.Site == name)))
    read = [f for f in part.inputFiles() if "/part=" in f]
    assert read and len({f.split("/part=")[1].split("/")[0] for f in store.base.inputFiles()}) > 20
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(part" in plan or "PartitionFilters: [(part" in plan

"""Merged raw tables as input of other jobs, and the mart rows an upload changes."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of, spark_rows
from tests.test_golden import write_tables
from tidepool.plans import density, diversity, landing, refresh
from tidepool.protocol import RAW_COLUMNS
from tidepool.sources import landed
from tidepool.sources.tables import current_version, raw_tables_folder

KEYS = ("state", "site_name", "year", "is_absence_record")


def plain_changes(spark, old_dir: str, new_dir: str) -> list[tuple]:
    out = []
    for name in ("kelp_site_year_mart", "biodiversity_mart_2025"):
        versions = []
        for folder in (old_dir, new_dir):
            mart = (density.models(spark, folder).site_year_mart if name.startswith("kelp")
                    else diversity.models(spark, folder, 2025, on_zero="null").mart)
            rows = {}
            for r in mart.collect():
                d = {"state": "CA", "is_absence_record": None, **r.asDict()}
                d["year"] = d.pop("survey_year", d.get("year"))
                del d["latitude"], d["longitude"]
                rows[tuple(d[k] for k in KEYS)] = d
            versions.append(rows)
        old, new = versions
        for key in old.keys() | new.keys():
            if old.get(key) != new.get(key):
                out.append((name, *key, "added" if key not in old else "removed" if key not in new else "changed"))
    return out


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_changes_are_those_of_both_marts(spark, scratch_dir, sample):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], sample)
    got = spark_rows(refresh.upload_batch_refresh(spark, data_dir, scratch_dir))
    merged = raw_tables_folder(spark, f"{scratch_dir}/merged_tables")
    want = plain_changes(spark, data_dir, merged)
    assert {r[-1] for r in want} >= {"added", "changed"}
    assert_same_rows(got, rows_of(want))
    # The stored marts are those of the merged tables.
    mart = density.kelp_site_year_mart(spark, merged, f"{scratch_dir}/again")
    assert_same_rows(spark_rows(spark.read.parquet(current_version(spark, f"{scratch_dir}/uploaded/kelp_site_year_mart")).select(mart.columns)), spark_rows(mart))


def _land(spark, folder: str, files: list[tuple[int, str, int, str]]) -> None:
    rows = [(i, path, None, dt.datetime(2025, 9, day), text) for i, path, day, text in files]
    spark.createDataFrame(rows, landed.LANDED_SCHEMA).write.mode("overwrite").parquet(os.path.join(folder, "landed_files.parquet"))


def test_corrected_upload_and_failed_rebuild(spark, scratch_dir):
    # All files are made up for the test.
    line = lambda site, amount, distance=30: f"{site},39,-123,2025,2025-08-01,20,1,Giant Kelp,{amount},5,{distance}"
    text = lambda *lines: "\n".join([",".join(RAW_COLUMNS), *lines])
    data = write_tables(spark, os.path.join(scratch_dir, "data"))
    _land(spark, data, [(1, "landing/ca/2025/a.csv", 1, text("broken"))])
    root = os.path.join(scratch_dir, "tables")
    assert refresh.upload_batch_refresh(spark, data, root).count() == 0

    _land(spark, data, [(1, "landing/ca/2025/a.csv", 1, text(line("New", 1))), (2, "landing/xx/2025/b.csv", 1, text(line("Nowhere", 1)))])
    got = {(r.mart, r.site_name, r.change) for r in refresh.upload_batch_refresh(spark, data, root).collect()}
    assert got == {("kelp_site_year_mart", "New", "added"), ("biodiversity_mart_2025", "New", "added")}

    # Merging a correction into the merged tables replaces the rows of the first version.
    merged = raw_tables_folder(spark, f"{root}/merged_tables")
    _land(spark, merged, [(3, "landing/ca/2025/a.csv", 2, text(line("New", 2)))])
    later = os.path.join(scratch_dir, "later")
    got = {(r.mart, r.site_name, r.is_absence_record, r.change) for r in refresh.upload_batch_refresh(spark, merged, later).collect()}
    assert got == {("kelp_site_year_mart", "New", False, "removed"), ("kelp_site_year_mart", "New", True, "added")}
    assert landing.existing_raw(spark, raw_tables_folder(spark, f"{later}/merged_tables")).where("Site = 'New'").count() == 1

    # A date that is none passes into a raw table; the rebuild fails and both marts stay.
    marts = [f"{later}/uploaded/{name}" for name in ("kelp_site_year_mart", "biodiversity_mart_2025")]
    versions = [current_version(spark, m) for m in marts]
    bad = spark.read.parquet(os.path.join(merged, "algae_ca.parquet")).withColumn("Date", F.lit("no date"))
    broken = write_tables(spark, os.path.join(scratch_dir, "broken"), ca=[tuple(r) for r in bad.select(*RAW_COLUMNS).collect()])
    _land(spark, broken, [(3, "landing/ca/2025/a.csv", 2, text(line("New", 2)))])
    with pytest.raises(Exception):
        refresh.upload_batch_refresh(spark, broken, later)
    assert [current_version(spark, m) for m in marts] == versions

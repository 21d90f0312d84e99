"""Odd deliveries, coordinates and interrupted runs. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tidepool.plans import density, quality, reconcile, refresh, reports
from tidepool.protocol import RAW_COLUMNS, RAW_SCHEMA
from tidepool.sources import landed
from tidepool.sources.tables import publish_table, read_table
from tidepool.streaming.landed_stream import LandedStore, existing_raw

HEADER = ",".join(RAW_COLUMNS)


def raw_row(site="Reef", lat=36.5, year=2024, date=None, code="Giant Kelp", amount=1, stipes=4, transect=1):
    return (site, lat, -121.9, year, date or f"{year}-07-01", 30.0, transect, code, amount, stipes, 30.0)


def write_raw(spark, folder, rows, table="algae_ca"):
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")


@pytest.mark.parametrize(("site", "read"), [
    ('"' + 'x, ""y"" ' * 3000 + '"', 'x, "y" ' * 3000),
    ('Reef "A" North', 'Reef "A" North'),
    ('"a"b"', '"a"b"'),
    ('""', ""),
])
def test_quotes_in_landed_lines(spark, site, read):
    line = f"{site},36.5,-121.9,2025,2025-07-01,30,1,\"Giant, Kelp\",1,4,30"
    files = spark.createDataFrame([(1, "landing/ca/x.csv", "CA", dt.datetime(2025, 8, 1), f"{HEADER}\n{line}\n")], landed.LANDED_SCHEMA)
    row = landed.accepted_rows(landed.parse_landed(files)).collect()[0]
    assert (row.Site, row.Classcode, row.Stipes) == (read, "Giant, Kelp", 4)


def test_line_break_characters_do_not_end_a_number(spark):
    line = "Reef,36.5,-121.9,2025\u0085,2025-07-01,30,1,Giant Kelp,1,4,30"
    files = spark.createDataFrame([(1, "no-slash", "CA", dt.datetime(2025, 8, 1), f"{HEADER}\n{line}\n")], landed.LANDED_SCHEMA)
    parsed = landed.parse_landed(files)
    assert landed.accepted_rows(parsed).count() == 0 and landed.rejected_rows(parsed).count() == 1
    assert files.select(landed.target_state("path")).first()[0] is None


def test_registry_survives_a_lost_decimal_point(spark, scratch_dir):
    write_raw(spark, scratch_dir, [raw_row(lat=36_000_000.0), raw_row(lat=36.0)])
    assert float(density.ca_site_registry(spark, scratch_dir).first()["latitude"]) == 18_000_018.0


def test_california_jobs_need_no_other_state(spark, scratch_dir):
    write_raw(spark, scratch_dir, [raw_row(), raw_row(year=2025)])
    assert reports.kelp_density_vs_diversity(spark, scratch_dir).count() == 2
    assert reports.site_coordinate_mart_mismatch(spark, scratch_dir).count() == 1


def test_backfill_builds_a_missing_mart_and_drops_years_without_rows(spark, scratch_dir):
    root = os.path.join(scratch_dir, "tables")
    write_raw(spark, scratch_dir, [raw_row(year=y) for y in (2022, 2024, 2025)])
    density.density_mart_year_backfill(spark, scratch_dir, table_root=root)
    stored = lambda: sorted(r.survey_year for r in read_table(spark, f"{root}/kelp_site_year_mart").collect())
    assert stored() == [2022, 2024, 2025]
    write_raw(spark, scratch_dir, [raw_row(year=2025)])
    assert density.density_mart_year_backfill(spark, scratch_dir, table_root=root).count() == 1
    assert stored() == [2022, 2025]


def test_a_started_commit_is_no_commit_and_missed_refreshes_are_known(spark, scratch_dir):
    write_raw(spark, scratch_dir, [raw_row()])
    store = LandedStore(spark, f"{scratch_dir}/store", existing_raw(spark, scratch_dir, ("CA",)))
    os.makedirs(f"{scratch_dir}/store/versions/batch=0/attempt=stopped/_temporary")
    assert not store.committed(0)
    line = "Cove,36.5,-121.9,2025,2025-07-01,30,1,Giant Kelp,1,4,30"
    files = spark.createDataFrame([(1, "landing/ca/x.csv", "CA", dt.datetime(2025, 8, 1), f"{HEADER}\n{line}\n")], landed.LANDED_SCHEMA)
    assert [r.Site for r in store.apply(files, 0).collect()] == ["Cove"]
    assert store.committed(0) and not store.refreshed(0)
    store.mark_refreshed(0)
    assert store.refreshed(0) and store.merged().count() == 2


def test_streamed_mart_follows_changed_raw_tables(spark, scratch_dir):
    line = "Cove,36.5,-121.9,2025,2025-07-01,30,1,Giant Kelp,1,4,30"
    files = spark.createDataFrame([(1, "landing/ca/x.csv", "CA", dt.datetime(2025, 8, 1), f"{HEADER}\n{line}\n")], landed.LANDED_SCHEMA)
    files.coalesce(1).write.parquet(f"{scratch_dir}/landed_files.parquet")
    sites = lambda: {r.site_name for r in refresh.kelp_mart_stream_refresh(spark, scratch_dir).collect()}
    write_raw(spark, scratch_dir, [raw_row()])
    assert sites() == {"Reef", "Cove"}
    write_raw(spark, scratch_dir, [raw_row(), raw_row(site="New")])
    assert sites() == {"Reef", "Cove", "New"}


def test_table_pointer_is_replaced_as_a_whole(spark, scratch_dir):
    for n in (1, 2):
        publish_table(spark.range(n), f"{scratch_dir}/t")
    assert read_table(spark, f"{scratch_dir}/t").count() == 2
    assert [f for f in os.listdir(f"{scratch_dir}/t") if not f.startswith(("v-", "."))] == ["_CURRENT"]


def test_quality_gate(spark, scratch_dir):
    write_raw(spark, scratch_dir, [raw_row()])
    good = quality.survey_quality_gate(spark, scratch_dir).first()
    assert good.rules == 37 and good.publishable and good.failed_rules == []
    write_raw(spark, scratch_dir, [raw_row(), (None, *raw_row()[1:])])
    bad = quality.survey_quality_gate(spark, scratch_dir).first()
    assert not bad.publishable and "ca_observations.site_name.not_null" in bad.failed_rules
    assert bad.passed + bad.warned + bad.failed == 37


def test_reconciled_spelling(spark, scratch_dir):
    sites = ["Big  Reef", "Big Reef ", "BIG REEF", " cove", "Cove", None]
    write_raw(spark, scratch_dir, [raw_row(site=s, code=c) for s, c in zip(sites, ["giant kelp", "Giant Kelp", "Giant Kelp", None, " Palm (<30)", "Palm (>30)"], strict=True)])
    write_raw(spark, scratch_dir, [raw_row(site="big reef")], "algae_or")
    write_raw(spark, scratch_dir, [], "algae_wa")
    out = reconcile.reconciled_raw_tables(spark, scratch_dir)
    got = sorted((r.state, str(r.Site), str(r.Classcode)) for r in out.collect())
    assert got == sorted([("CA", "Big Reef", "Giant Kelp")] * 3 + [("CA", "Cove", "None"), ("CA", "Cove", "Palm (<30)"), ("CA", "None", "Palm (>30)"), ("OR", "big reef", "Giant Kelp")])

"""The landed-file parser against a plain-Python reading of the same rules.

The brute-force reader below uses Python's ``csv`` module line by line; the
Spark parser must accept, reject and type exactly the same lines.
"""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import duckdb
import pytest

from tests.compare import assert_same_rows, rows_of, spark_rows
from tidepool.plans import landing
from tidepool.protocol import RAW_COLUMNS

DECIMAL = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")
INTEGER = re.compile(r"^[+-]?[0-9]+$")
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
KIND = {"Site": "text", "Latitude": "dec", "Longitude": "dec", "Year": "int", "Date": "date",
        "Depth_ft": "dec", "Transect": "int", "Classcode": "text", "Amount": "int",
        "Stipes": "int", "Distance": "dec"}


def _valid(kind, v):
    if v is None or kind == "text":
        return True
    if kind == "dec":
        return bool(DECIMAL.match(v))
    if kind == "int":
        return bool(INTEGER.match(v)) and -2**63 <= int(v) < 2**63
    if not DATE.match(v):
        return False
    try:
        dt.date.fromisoformat(v)
        return True
    except ValueError:
        return False


def _typed(kind, v):
    if v is None or kind in ("text", "date"):
        return v
    return float(v) if kind == "dec" else int(v)


def brute_force(deliveries):
    """(accepted rows, rejected rows, header facts) for distinct deliveries."""
    accepted, rejected, headers = [], [], []
    for did, path, content in deliveries:
        body = content[1:] if content.startswith("\ufeff") else content
        lines = body.split("\n")
        header_line = lines[0][:-1] if lines[0].endswith("\r") else lines[0]
        header = next(csv.reader([header_line]))
        header_ok = sorted(header) == sorted(RAW_COLUMNS) and len(header) == 11
        data_lines = accepted_lines = 0
        for i, raw in enumerate(lines[1:], start=2):
            line = raw[:-1] if raw.endswith("\r") else raw
            if not line.strip():
                continue
            data_lines += 1
            if not header_ok:
                rejected.append((did, path, i, "header", None, line))
                continue
            fields = next(csv.reader([line]))
            if len(fields) != 11:
                rejected.append((did, path, i, "field_count", None, line))
                continue
            values = {c: (None if f == "NA" else f) for c, f in zip(header, fields)}
            bad = next((c for c in RAW_COLUMNS if not _valid(KIND[c], values[c])), None)
            if bad:
                rejected.append((did, path, i, "bad_value", bad, line))
                continue
            accepted_lines += 1
            accepted.append((did, path, i, *[_typed(KIND[c], values[c]) for c in RAW_COLUMNS]))
        headers.append((did, path, header_ok, header == list(RAW_COLUMNS),
                        content.startswith("\ufeff"), lines[0].endswith("\r"),
                        data_lines, accepted_lines if header_ok else 0))
    return accepted, rejected, headers


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed_case(request):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    con = duckdb.connect()
    deliveries = con.execute(
        "SELECT DISTINCT delivery_id, path, content FROM read_parquet(?)",
        [os.path.join(data_dir, "landed_files.parquet")]).fetchall()
    return data_dir, brute_force(deliveries)


def test_accepted_lines_match(spark, landed_case):
    data_dir, (accepted, _, _) = landed_case
    assert_same_rows(spark_rows(landing.landed_csv_parse(spark, data_dir)), rows_of(accepted))


def test_rejected_lines_match(spark, landed_case):
    data_dir, (_, rejected, _) = landed_case
    assert_same_rows(spark_rows(landing.landed_quarantine_report(spark, data_dir)),
                     rows_of(rejected))


def test_header_check_matches(spark, landed_case):
    data_dir, (_, _, headers) = landed_case
    assert_same_rows(spark_rows(landing.landed_file_header_check(spark, data_dir)),
                     rows_of(headers))


def test_quoted_fields_and_odd_lines(spark):
    # Made-up file text for the test: quoted commas, doubled quotes, CRLF, a BOM,
    # a blank line, a truncated line and an unparsable amount.
    header = ",".join(RAW_COLUMNS)
    content = ("\ufeff" + header + "\r\n"
               '"Reef, North ""A""",36.5,-121.9,2025,2025-07-01,20,1,Giant Kelp,1,8,30\r\n'
               "\r\n"
               "Reef,36.5,-121.9,2025,2025-07-01,20,1,Giant Kelp\r\n"
               "Reef,36.5,-121.9,2025,2025-07-01,20,1,Giant Kelp,1O,8,30\r\n"
               "Reef,36.5,-121.9,2025,2025-02-30,20,1, Giant Kelp ,NA,NA,30\r\n")
    df = spark.createDataFrame(
        [(7, "landing/ca/2025/reef_2025-07-01.csv", "CA", dt.datetime(2025, 8, 1), content)],
        "delivery_id bigint, path string, state string, received_at timestamp, content string")
    from tidepool.sources import landed as L
    c = L.parse_landed(L.distinct_deliveries(df))
    got = {r.line_number: (r.reason, r.column_name, r.Site) for r in c.collect()}
    assert got[2] == (None, None, 'Reef, North "A"')
    assert 3 not in got
    assert got[4][0] == "field_count"
    assert got[5][:2] == ("bad_value", "Amount")
    assert got[6][:2] == ("bad_value", "Date")


def test_pipelines_run_on_lazily_merged_tables(spark, landed_case):
    # Rejected lines hold unparsable dates; the optimizer may move date casts
    # of later jobs below the accept filter, so rejected values must be NULL.
    from pyspark.sql import functions as F

    from tidepool.plans.density import DensityModels
    data_dir, (accepted, _, _) = landed_case
    merged = landing.upsert_landed(landing.existing_raw(spark, data_dir),
                                   landing.read_landed(spark, data_dir))
    ca = merged.where(F.col("state") == "CA").select(*RAW_COLUMNS)
    assert DensityModels(ca).site_year_mart.count() > 0


@pytest.fixture(scope="module")
def landed_meta(landed_case):
    data_dir, (accepted, _, _) = landed_case
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    meta = con.execute(
        "SELECT DISTINCT delivery_id, path, state, received_at FROM read_parquet(?)",
        [os.path.join(data_dir, "landed_files.parquet")]).fetchall()
    raw = {}
    for state, table in (("CA", "algae_ca"), ("OR", "algae_or"), ("WA", "algae_wa")):
        raw[state] = con.execute("SELECT * FROM read_parquet(?)",
                                 [os.path.join(data_dir, f"{table}.parquet")]).fetchall()
    latest = {}
    for did, path, _, received in meta:
        if path not in latest or (received, did) > latest[path]:
            latest[path] = (received, did)
    latest_ids = {did for _, did in latest.values()}
    target = {"ca": "CA", "or": "OR", "wa": "WA"}
    applied = [(target.get(r[1].split("/")[1].lower()), *r) for r in accepted if r[0] in latest_ids]
    return data_dir, accepted, meta, raw, [a for a in applied if a[0] is not None]


def test_late_uploads_match(spark, landed_meta):
    data_dir, accepted, meta, _, _ = landed_meta
    newest = {}
    for row in accepted:
        if row[7] is not None:
            d = dt.date.fromisoformat(row[7])
            newest[row[0]] = max(newest.get(row[0], d), d)
    want = []
    for did, path, state, received in meta:
        if did in newest:
            lag = (received.astimezone(dt.timezone.utc).date() - newest[did]).days
            if lag > 90:
                want.append((did, path, state, received, newest[did], lag))
    got = spark_rows(landing.late_upload_report(spark, data_dir))
    assert_same_rows(got, rows_of(want))


def test_unknown_sites_match(spark, landed_meta):
    data_dir, _, _, raw, applied = landed_meta
    known = {(state, r[0]) for state, rows in raw.items() for r in rows if r[0] is not None}
    groups = {}
    for state, _did, path, _line, site, *_ in applied:
        if site is not None and (state, site) not in known:
            paths, n = groups.get((state, site), (set(), 0))
            groups[(state, site)] = (paths | {path}, n + 1)
    want = [(s, site, len(p), n) for (s, site), (p, n) in groups.items()]
    got = spark_rows(landing.landed_unknown_sites(spark, data_dir))
    assert_same_rows(got, rows_of(want))


def test_upsert_matches(spark, landed_meta, scratch_dir):
    data_dir, _, _, raw, applied = landed_meta
    want = [(state, None, *r) for state, rows in raw.items() for r in rows]
    want += [(state, path, *values) for state, _did, path, _line, *values in applied]
    got = spark_rows(landing.landed_upload_merge(spark, data_dir, scratch_dir))
    assert_same_rows(got, rows_of(want))

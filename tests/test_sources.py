"""Sources and sinks: raw reads, survey CSV, views and versioned stored tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidepool.plans.exports import survey_csv_load
from tidepool.protocol import RAW_COLUMNS, RAW_SCHEMA
from tidepool.sources.exports import read_survey_csv
from tidepool.sources.tables import (
    current_version,
    intermediate_table,
    publish_table,
    publish_view,
    raw_tables_folder,
    raw_union,
    read_source,
    read_table,
    replace_rows,
)

# Made-up survey rows for the tests.
ROWS = [
    ("Reef, North", 36.5, -121.9, 2025, "2025-07-01", 20.0, 1, "Giant Kelp", 1, 8, 30.0),
    ("Reef", None, -121.9, 2024, "2024-07-01", None, 2, " Wire Weed", 4, None, 12.5),
]


def _write_csv(path, header, rows):
    with open(path, "w") as fh:
        fh.write(",".join(header) + "\n")
        for r in rows:
            vals = ["NA" if v is None else (f'"{v}"' if isinstance(v, str) and "," in v else str(v))
                    for v in r]
            fh.write(",".join(vals) + "\n")


def test_survey_csv_round_trip(spark, tmp_path):
    path = str(tmp_path / "survey.csv")
    _write_csv(path, RAW_COLUMNS, ROWS)
    got = [tuple(r) for r in read_survey_csv(spark, path).collect()]
    assert sorted(got, key=str) == sorted(ROWS, key=str)


def test_survey_csv_binds_by_header_name(spark, tmp_path):
    # One export of two files, whose columns stand in different orders; one has a column more.
    folder = tmp_path / "export"
    folder.mkdir()
    _write_csv(str(folder / "part 1.csv"), RAW_COLUMNS, ROWS[:1])
    _write_csv(str(folder / "part 2.csv"), ["Diver", *RAW_COLUMNS[::-1]], [("A", *r[::-1]) for r in ROWS[1:]])
    got = [tuple(r) for r in read_survey_csv(spark, str(folder)).collect()]
    assert sorted(got, key=str) == sorted(ROWS, key=str)


def test_survey_csv_keeps_text(spark, tmp_path):
    texts = ["", " two  ends\t", 'say "kelp"', 'a,"b', "back\\slash", '\\"', "one\ntwo", "one\r\ntwo", "one\rtwo", "\u00a0Fucus\u00a0", "na", "#1"]
    rows = [(t, 0.1 + i, -1e-7, 2025, "2025-07-01", None, 1, t, 2**62 + i, None, 30.0) for i, t in enumerate(texts)]
    path = tmp_path / "texts.csv"
    quoted = lambda v: "NA" if v is None else '"' + v.replace('"', '""') + '"' if isinstance(v, str) else repr(v)
    lines = [",".join(RAW_COLUMNS), *[",".join(map(quoted, r)) for r in rows], 'NA,1,1,2025,NA,1,1,"NA",1,1,1', ",1,1,2025,2025-07-01,1,1,,1,1,1"]
    path.write_bytes(("\ufeff" + "\n".join(lines) + "\n").encode())
    got = [tuple(r) for r in read_survey_csv(spark, str(path)).collect()]
    want = [*rows, (None, 1.0, 1.0, 2025, None, 1.0, 1, None, 1, 1, 1.0), ("", 1.0, 1.0, 2025, "2025-07-01", 1.0, 1, "", 1, 1, 1.0)]
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_many_tasks_read_a_large_survey_csv(spark, tmp_path, end):
    rows = [(f'Reef "{i}", North ', 36.5, None, 2025, "2025-07-01", 20.0, i, "", 1, 8, 30.0) for i in range(3000)]
    quoted = lambda v: "NA" if v is None else '"' + v.replace('"', '""') + '"' if isinstance(v, str) else repr(v)
    text = end.join([",".join(RAW_COLUMNS), *[",".join(map(quoted, r)) for r in rows], ""])
    folder = tmp_path / "export"
    folder.mkdir()
    (folder / "large file.csv").write_bytes(text.encode())
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        read = read_survey_csv(spark, str(folder))
        assert read.rdd.getNumPartitions() > 5
        assert sorted(map(tuple, read.collect()), key=str) == sorted(rows, key=str)
        # A file with line breaks within fields stays whole, beside the one that is shared.
        (folder / "breaks.csv").write_bytes(text.replace("North", "No\nrth").encode())
        both = read_survey_csv(spark, str(folder))
        want = [*rows, *[(r[0].replace("North", "No\nrth"), *r[1:]) for r in rows]]
        assert sorted(map(tuple, both.collect()), key=str) == sorted(want, key=str)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


@pytest.mark.parametrize("change", [
    lambda header, rows: (["Depth (ft)" if c == "Depth_ft" else c for c in header], rows),
    lambda header, rows: (["Year" if c == "Amount" else c for c in header], rows),
    lambda header, rows: (header, [(*rows[0][:8], "1O", *rows[0][9:])]),
    lambda header, rows: (header, [(*rows[0][:10], "30d")]),
    lambda header, rows: (header, [(*rows[0][:8], 1.5, *rows[0][9:])]),
    lambda header, rows: (header, [rows[0][:10]]),
    lambda header, rows: (header, [(*rows[0][:3], "", *rows[0][4:])]),
])
def test_bad_survey_csv_leaves_the_raw_tables(spark, tmp_path, change):
    data, root = tmp_path / "data", str(tmp_path / "tables")
    data.mkdir()
    for table in ("algae_ca", "algae_or", "algae_wa"):
        _write_csv(str(data / f"{table}.csv"), RAW_COLUMNS, ROWS)
    assert survey_csv_load(spark, str(data), root).count() == 6
    folder = raw_tables_folder(spark, f"{root}/raw_tables")
    _write_csv(str(data / "algae_wa.csv"), *change(list(RAW_COLUMNS), ROWS))
    with pytest.raises(Exception):
        survey_csv_load(spark, str(data), root)
    assert raw_tables_folder(spark, f"{root}/raw_tables") == folder
    assert raw_union(spark, folder).count() == 6


def test_intermediate_table_lasts_for_its_block(spark):
    with intermediate_table(spark.range(5)) as rows:
        files = rows.inputFiles()
        assert rows.count() == 5
    assert not any(os.path.exists(f.removeprefix("file://")) for f in files)


def test_read_source_checks_types(spark, tmp_path):
    good = str(tmp_path / "good.parquet")
    spark.createDataFrame(ROWS, RAW_SCHEMA).write.parquet(good)
    assert read_source(spark, good).columns == list(RAW_COLUMNS)
    bad = str(tmp_path / "bad.parquet")
    spark.createDataFrame(ROWS, RAW_SCHEMA).withColumn("Year", F.col("Year").cast("string")) \
        .write.parquet(bad)
    with pytest.raises(ValueError):
        read_source(spark, bad)


def test_view_is_queryable(spark):
    publish_view(spark.createDataFrame(ROWS, RAW_SCHEMA), "survey_rows_test")
    assert spark.sql("SELECT count(*) AS n FROM survey_rows_test").first().n == 2


def test_second_publish_replaces_the_first(spark, tmp_path):
    loc = str(tmp_path / "mart")
    publish_table(spark.range(5), loc)
    first = current_version(spark, loc)
    publish_table(spark.range(3), loc)
    assert current_version(spark, loc) != first
    assert read_table(spark, loc).count() == 3


def test_failed_write_keeps_previous_version(spark, tmp_path):
    loc = str(tmp_path / "mart")
    publish_table(spark.range(4), loc)
    failing = spark.range(10).select((F.lit(1) / (F.col("id") - F.col("id"))).alias("x"))
    with pytest.raises(Exception):
        publish_table(failing, loc)
    assert read_table(spark, loc).count() == 4


def test_replace_rows_touches_only_given_years(spark, tmp_path):
    loc = str(tmp_path / "parts")
    df = spark.createDataFrame([(2024, 1), (2024, 2), (2025, 3)], "year bigint, v bigint")
    publish_table(df, loc, ["year"])
    replace_rows(spark.createDataFrame([(2025, 9)], "year bigint, v bigint"), loc,
                 F.col("year") == F.lit(2025), ["year"])
    got = sorted(tuple(r) for r in read_table(spark, loc).select("year", "v").collect())
    assert got == [(2024, 1), (2024, 2), (2025, 9)]


def test_work_dir_falls_back_for_a_local_session_without_setting(tmp_path):
    import os
    import subprocess
    import sys
    import textwrap
    script = textwrap.dedent("""
        from pyspark.sql import SparkSession
        from tidepool.sources.tables import work_dir
        spark = (SparkSession.builder.master("local[1]")
                 .config("spark.ui.enabled", "false").getOrCreate())
        first, second = work_dir(spark), work_dir(spark)
        assert first == second and "tidepool-" in first, (first, second)
        print("OK", first)
    """)
    empty_conf = tmp_path / "conf"
    empty_conf.mkdir()
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, SPARK_CONF_DIR=str(empty_conf),
               PYTHONPATH=root + os.pathsep + os.environ.get("PYTHONPATH", ""))
    out = subprocess.run([sys.executable, "-c", script], env=env, capture_output=True,
                         text=True, timeout=300)
    assert "OK" in out.stdout, out.stderr[-2000:]

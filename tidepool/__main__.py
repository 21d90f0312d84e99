"""Run one named job: ``python -m tidepool JOB DATA_DIR [--out PATH] [--show N]``.

Without ``--out`` the first rows are printed; with it the result is stored as
Parquet at PATH (a new folder; an existing one is never replaced).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tidepool.operators.quality import raise_on_error
from tidepool.plans.catalog import JOBS
from tidepool.sources.tables import raw_tables_folder


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidepool", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding <table>.parquet raw tables, or where a job stored them")
    parser.add_argument("--out", help="store the result as Parquet at this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tidepool-{args.job}").getOrCreate()
    df = JOBS[args.job](spark, raw_tables_folder(spark, args.data_dir))
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    if args.job == "survey_quality_report":
        raise_on_error(df)
    if args.job == "survey_quality_gate" and not df.first()["publishable"]:
        raise SystemExit("an error rule of the quality report has failures: the data is not publishable")


if __name__ == "__main__":
    main()

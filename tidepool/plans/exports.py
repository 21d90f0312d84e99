"""Load the regional survey exports into the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.plans.density import mart_location
from tidepool.protocol import STATE_TABLES
from tidepool.sources.exports import read_survey_csv
from tidepool.sources.tables import publish_raw_tables, raw_union


def survey_csv_load(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Load ``algae_ca.csv``, ``algae_or.csv`` and ``algae_wa.csv`` of ``data_dir`` and return their rows.

    Each may be one file or a folder of files. The three raw tables are replaced together,
    under ``raw_tables`` of the table folder, and only if every file could be read.
    """
    exports = {state: read_survey_csv(spark, f"{data_dir.rstrip('/')}/{table}.csv") for state, table in STATE_TABLES.items()}
    folder = publish_raw_tables(exports, mart_location(spark, table_root, "raw_tables", data_dir))
    return raw_union(spark, folder)

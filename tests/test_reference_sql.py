"""Each job against its plain-SQL statement, run on DuckDB over the same tables.

Runs on the regular sample and on the odd sample (NULLs in every column,
repeated rows and repeated keys).
"""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, duck, duck_rows, spark_rows
from tidepool.plans.catalog import JOBS
from tidepool.plans.reference_sql import available, reference_sql

ORDERED = {"biodiversity_mart_2025"}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_sql(spark, name, sample):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], sample)
    got = spark_rows(JOBS[name](spark, data_dir))
    want = duck_rows(duck(data_dir), reference_sql(name))
    assert_same_rows(got, want, ordered=name in ORDERED)

"""The upload history gives, for any time, the rows of a merge of all deliveries up to then."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tidepool.plans import landing


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_rows_in_force(spark, scratch_dir, sample):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], sample)
    history = landing.survey_upload_history(spark, data_dir, scratch_dir)
    deliveries = landing.read_landed(spark, data_dir)
    times = sorted(r.received_at for r in deliveries.select("received_at").distinct().collect())
    columns = landing.MERGED_COLUMNS
    for t in (times[0], times[len(times) // 2], times[-1]):
        in_force = history.where((F.col("valid_from") <= F.lit(t)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(t))))
        merged = landing.latest_accepted(deliveries.where(F.col("received_at") <= F.lit(t)))
        assert_same_rows(spark_rows(in_force.select(*columns)), spark_rows(merged.select(*columns)))
    assert history.count() == history.select("delivery_id", "line_number").distinct().count()
    again = landing.survey_upload_history(spark, data_dir, scratch_dir)
    assert again.count() == history.count() > in_force.count()

"""Physical-plan checks: what every job must never do at scale."""

from __future__ import annotations

import os
import re

import pytest

from tidepool.plans.catalog import JOBS

# Jobs whose work happens in a streaming query or across several writes, or that read CSV exports.
SKIP = {"survey_csv_load", "landed_upload_stream", "kelp_mart_stream_refresh", "biodiversity_mart_stream_refresh",
        "refresh_all_models"}

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("name", sorted(set(JOBS) - SKIP))
def test_plan_has_no_python_cartesian_or_global_window(spark, sample_dir, name):
    plan = _plan(JOBS[name](spark, sample_dir))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"
    assert not re.search(r"Window \[[^\n]*\], \[\], \[", plan), f"{name} has an unpartitioned window"


def test_year_filter_reaches_every_scan(spark, sample_dir):
    from tidepool.plans import diversity
    plan = diversity.models(spark, sample_dir, 2025).mart._jdf.queryExecution() \
        .executedPlan().toString()
    scans = [ln for ln in plan.splitlines() if "FileScan parquet" in ln]
    assert scans and all("EqualTo(Year,2025)" in ln for ln in scans)


def test_scans_read_only_needed_columns(spark, sample_dir):
    from tidepool.plans import density
    plan = _plan(density.ca_site_registry(spark, sample_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("Classcode" not in s and "Stipes" not in s for s in schemas)


def test_top_n_limits_before_the_shuffle(spark, sample_dir):
    from tidepool.plans import reports
    plan = _plan(reports.top_kelp_sites_by_year(spark, sample_dir))
    assert plan.count("WindowGroupLimit") >= 2

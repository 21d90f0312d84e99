"""Models built from stored visit profiles equal those built from the raw rows."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, spark_rows
from tidepool.operators import quality as rules
from tidepool.plans import density, quality


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_same_models_and_report(spark, scratch_dir, sample):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], sample)
    plain = density.models(spark, data_dir)
    models = ["transect_density", "transect_absences", "site_registry", "site_year_mart"]
    with density.models_from_visits(density.ca_raw(spark, data_dir)) as m:
        for name in models:
            got = getattr(m, name)
            assert_same_rows(spark_rows(got), spark_rows(getattr(plain, name).select(got.columns)))
            assert "algae_ca" not in got._jdf.queryExecution().executedPlan().toString()
    frames = dict(zip(["kelp_transect_density", "kelp_transect_absences", "ca_site_registry", "kelp_site_year_mart"],
                      [getattr(plain, name) for name in models], strict=True))
    want = rules.validate({"ca_observations": plain.observations, **frames}, quality.SURVEY_RULES)
    assert_same_rows(spark_rows(quality.survey_quality_report(spark, data_dir, scratch_dir)), spark_rows(want))

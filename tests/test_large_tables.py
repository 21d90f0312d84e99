"""What keeps jobs fast, and the memory of a task small, when the tables are large."""

from __future__ import annotations

import re

import pytest

from tidepool.plans import audits, reconcile, species
from tidepool.sources import landed


@pytest.mark.parametrize("job", [audits.duplicate_observation_audit, audits.species_occurrence_by_year,
                                 species.transect_effort_corrected_density_by_species, species.site_richness_at_equal_effort])
def test_raw_rows_are_not_aggregated_where_they_are_read(spark, sf_dir, capsys, job):
    job(spark, sf_dir).explain()
    plan = capsys.readouterr().out
    # From the scan upwards, rows are dealt out before the first aggregate.
    steps = re.findall(r"HashAggregate|Exchange hashpartitioning|FileScan", plan)
    assert steps[steps.index("FileScan") - 1] == "Exchange hashpartitioning"


def test_only_changed_spellings_are_listed(spark):
    rows = spark.createDataFrame([("Bull Kelp",)] * 3 + [(" bull  kelp",), ("Oar Weed",), (None,)], "Classcode string")
    found = reconcile.changed_spellings(rows, "Classcode", [])
    assert [tuple(r) for r in found.collect()] == [(" bull  kelp", "Bull Kelp")]
    got = reconcile.respelled(rows, found, "Classcode", []).groupBy("Classcode").count().collect()
    assert {tuple(r) for r in got} == {("Bull Kelp", 4), ("Oar Weed", 1), (None, 1)}


def test_parsing_of_landed_lines_is_compiled(spark, capsys):
    # The JVM interprets methods of more than 8,000 bytes.
    files = spark.createDataFrame([], landed.LANDED_SCHEMA)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        landed.parse_landed(landed.distinct_deliveries(files)).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000

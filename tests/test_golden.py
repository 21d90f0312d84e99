"""Both pipelines on a tiny hand-checked survey, and single-purpose edge cases.

All rows here are made up for the tests; expected values were worked out by
hand from the pipeline rules.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidepool.plans import density, diversity, quality
from tidepool.protocol import RAW_SCHEMA

NA = None

CA_ROWS = [
    ("Alder", 39.0, -123.75, 2025, "2025-07-01", 20.0, 1, "Giant Kelp", 1, 10, 30.0),
    ("Alder", 39.0, -123.75, 2025, "2025-07-01", 20.0, 1, "Giant Kelp", 1, 20, 30.0),
    ("Alder", 39.0, -123.75, 2025, "2025-07-01", 25.0, 2, "Giant Kelp", 1, 10, 15.0),
    ("Alder", 39.0, -123.75, 2025, "2025-07-01", 40.0, 3, "Southern Sea Palm (<30)", 10, NA, 30.0),
    ("Alder", 39.0, -123.75, 2025, "2025-07-01", 40.0, 3, "Southern Sea Palm (>30)", 20, NA, 15.0),
    ("Alder", 39.0, -123.75, 2025, "2025-07-01", 40.0, 3, "No Blade Kelp", 9, NA, 30.0),
    ("Alder", 39.7, -123.75, 2017, "2017-08-01", 20.0, 1, "Giant Kelp", 0, NA, NA),
    ("Birch", 34.45, -120.5, 2025, "2025-08-02", 28.0, 1, "No Blade Kelp", 4, NA, 30.0),
    ("Birch", 34.45, -120.5, 2018, "2018-08-02", 28.0, 1, "Torn Kelp", 3, NA, 30.0),
    ("Cedar", 33.0, -118.0, 2025, "2025-09-03", 35.0, 1, "Giant Kelp", 2, 12, 30.0),
    ("Cedar", 33.0, -118.0, 2016, "2016-09-03", 35.0, 1, "Giant Kelp", 1, 7, 0.0),
    ("Cedar", 33.0, -118.0, 2016, "2016-09-03", 45.0, 2, " Giant Kelp ", 1, 10, 12.0),
]
OR_ROWS = [
    ("Alder", 43.0, -124.5, 2025, "2025-06-10", 22.0, 1, "Feather Boa Kelp", 1, 6, 30.0),
    ("Alder", 43.0, -124.5, 2025, "2025-06-10", 22.0, 1, "Torn Kelp", 3, NA, 30.0),
    ("Alder", 43.0, -124.5, 2025, "2025-06-10", 22.0, 1, "Laminaria Spp", 1, NA, 30.0),
    ("Alder", 43.0, -124.5, 2025, "2025-06-10", 22.0, 1, "Giant Kelp", 1, NA, 30.0),
    ("Dune", 44.0, -124.25, 2024, "2024-06-11", 18.0, 1, "Torn Kelp", 5, NA, 30.0),
]
WA_ROWS = [
    ("Elm", 48.0, -123.0, 2025, "2025-07-20", 15.0, 1, "Wire Weed", 5, NA, 30.0),
    ("Elm", 48.0, -123.0, 2025, "2025-07-20", 15.0, 1, NA, 5, NA, 30.0),
    ("Elm", 48.0, -123.0, 2025, "2025-07-20", 15.0, 1, "Horn Weed", 0, NA, 30.0),
]


def write_tables(spark, folder, ca=CA_ROWS, or_=OR_ROWS, wa=WA_ROWS):
    for name, rows in (("algae_ca", ca), ("algae_or", or_), ("algae_wa", wa)):
        spark.createDataFrame(rows, RAW_SCHEMA).write.mode("errorifexists").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_observations(spark, golden):
    obs = density.ca_observations(spark, golden)
    assert obs.count() == 12
    assert obs.where("is_presence_record").count() == 5
    assert obs.where("is_subsampled").count() == 4
    assert obs.where("species_common_name = 'Giant Kelp'").count() == 7


def test_transect_density(spark, golden):
    got = _rows(density.kelp_transect_density(spark, golden), "site_name", "survey_year",
                "transect_number", "plant_count", "total_stipes", "distance_surveyed_m",
                "is_subsampled", "stipes_per_meter", "stipes_per_30m_extrapolated")
    assert got == [
        ("Alder", 2025, 1, 2, 30, 30.0, False, 1.0, 30.0),
        ("Alder", 2025, 2, 1, 10, 15.0, True, 0.6667, 20.0),
        ("Cedar", 2016, 1, 1, 7, 0.0, True, None, None),
        ("Cedar", 2016, 2, 1, 10, 12.0, True, 0.8333, 25.0),
    ]


def test_transect_absences(spark, golden):
    got = _rows(density.kelp_transect_absences(spark, golden), "site_name", "survey_year",
                "transect_number", "distance_surveyed_m", "plant_count", "is_absence_record")
    assert got == [
        ("Alder", 2025, 3, 40.0, 0, True),
        ("Birch", 2018, 1, 28.0, 0, True),
        ("Birch", 2025, 1, 28.0, 0, True),
        ("Cedar", 2025, 1, 35.0, 0, True),
    ]


def test_site_registry(spark, golden):
    got = _rows(density.ca_site_registry(spark, golden), "site_name", "latitude", "longitude",
                "first_survey_year", "last_survey_year", "years_surveyed")
    assert got == [
        ("Alder", 39.1, -123.75, 2017, 2025, 2),
        ("Birch", 34.45, -120.5, 2018, 2025, 2),
        ("Cedar", 33.0, -118.0, 2016, 2025, 2),
    ]


def test_density_mart(spark, golden, scratch_dir):
    mart = density.kelp_site_year_mart(spark, golden, scratch_dir)
    got = _rows(mart, "site_name", "survey_year", "transects_surveyed", "transects_subsampled",
                "total_stipes_site", "avg_stipes_per_meter", "total_stipes_extrapolated",
                "total_plants_site", "avg_plants_per_transect", "any_transects_subsampled",
                "is_absence_record")
    assert got == [
        ("Alder", 2025, 1, 0, 0, 0.0, 0.0, 0, 0.0, False, True),
        ("Alder", 2025, 2, 1, 40, 0.8334, 50.0, 3, 1.5, True, False),
        ("Birch", 2018, 1, 0, 0, 0.0, 0.0, 0, 0.0, False, True),
        ("Birch", 2025, 1, 0, 0, 0.0, 0.0, 0, 0.0, False, True),
        ("Cedar", 2016, 2, 2, 17, 0.8333, 25.0, 2, 1.0, True, False),
        ("Cedar", 2025, 1, 0, 0, 0.0, 0.0, 0, 0.0, False, True),
    ]
    dates = mart.where("site_name = 'Alder' AND NOT is_absence_record").first()
    assert dates.earliest_survey_date == dt.date(2025, 7, 1) == dates.latest_survey_date
    assert mart.where("site_name = 'Alder'").first().latitude == 39.1


def test_quality_report(spark, golden):
    report = quality.survey_quality_report(spark, golden).collect()
    assert len(report) == 37
    failing = [(r.model, r.column_name, r.status, r.failures) for r in report if r.status != "pass"]
    assert failing == [("ca_observations", "distance_surveyed_m", "warn", 1)]


def test_quality_run_raises_only_on_error(spark, golden, scratch_dir):
    stored = quality.run_survey_quality(spark, golden, os.path.join(scratch_dir, "report"))
    assert stored.count() == 37


def test_diversity_mart(spark, golden, scratch_dir):
    mart = diversity.biodiversity_mart_2025(spark, golden, scratch_dir).collect()
    got = [(r.state, r.site_name, r.latitude, r.longitude, r.shannon_index, r.species_richness,
            r.pielou_evenness, r.hill_1d, r.ca_region, r.year) for r in mart]
    assert got == [
        ("CA", "Alder", 39.0, -123.75, 0.6931, 2, 0.9999, 1.9999, "Northern", 2025),
        ("CA", "Birch", 34.45, -120.5, 0.0, 0, 0.0, 1.0, "Central", 2025),
        ("CA", "Cedar", 33.0, -118.0, 0.0, 1, 0.0, 1.0, "Southern", 2025),
        ("OR", "Alder", 43.0, -124.5, 0.8979, 3, 0.8173, 2.4544, None, 2025),
        ("WA", "Elm", 48.0, -123.0, 0.6931, 1, 0.0, 1.9999, None, 2025),
    ]
    cedar = [r for r in mart if r.site_name == "Cedar"][0]
    assert str(cedar.shannon_index) == "0.0"


def test_species_abundance(spark, golden):
    got = {(r.state, r.site_name, r.species, r.normalized_amount)
           for r in diversity.species_abundance_2025(spark, golden).collect()}
    assert got == {
        ("CA", "Alder", "Giant Kelp", 50.0),
        ("CA", "Alder", "Southern Sea Palm", 50.0),
        ("CA", "Cedar", "Giant Kelp", 12.0),
        ("OR", "Alder", "Feather Boa Kelp", 6.0),
        ("OR", "Alder", "Laminaria Spp", 1.0),
        ("OR", "Alder", "Torn Kelp", 3.0),
        ("WA", "Elm", "Wire Weed", 5.0),
        ("WA", "Elm", None, 5.0),
    }
    assert diversity.regional_observations_2025(spark, golden).count() == 15


# ---------------------------------------------------------------------------
# Edge cases
# ---------------------------------------------------------------------------

def _edge(spark, tmp_path, ca, or_=(), wa=()):
    return write_tables(spark, str(tmp_path), list(ca), list(or_), list(wa))


def test_two_depths_split_one_transect(spark, tmp_path, scratch_dir):
    d = _edge(spark, tmp_path, [
        ("Reef", 36.0, -121.0, 2025, "2025-07-01", 20.0, 1, "Giant Kelp", 1, 5, 30.0),
        ("Reef", 36.0, -121.0, 2025, "2025-07-01", 25.0, 1, "Giant Kelp", 1, 7, 30.0),
    ])
    assert density.kelp_transect_density(spark, d).count() == 2
    mart = density.kelp_site_year_mart(spark, d, scratch_dir).collect()
    assert [(r.transects_surveyed, r.total_stipes_site) for r in mart] == [(1, 12)]


def test_null_date_transect_is_both_present_and_absent(spark, tmp_path):
    d = _edge(spark, tmp_path, [
        ("Reef", 36.0, -121.0, 2025, None, 20.0, 1, "Giant Kelp", 1, 5, 30.0),
    ])
    assert density.kelp_transect_density(spark, d).count() == 1
    assert density.kelp_transect_absences(spark, d).count() == 1


def test_max_distance_and_null_stipes(spark, tmp_path):
    d = _edge(spark, tmp_path, [
        ("Reef", 36.0, -121.0, 2025, "2025-07-01", 20.0, 1, "Giant Kelp", 1, 5, 10.0),
        ("Reef", 36.0, -121.0, 2025, "2025-07-01", 20.0, 1, "Giant Kelp", 1, 7, 30.0),
        ("Reef", 36.0, -121.0, 2025, "2025-07-01", 20.0, 2, "Giant Kelp", 1, None, 30.0),
    ])
    rows = {r.transect_number: r for r in density.kelp_transect_density(spark, d).collect()}
    assert rows[1].distance_surveyed_m == 30.0 and rows[1].is_subsampled is True
    assert rows[2].total_stipes is None and rows[2].stipes_per_meter is None


def test_zero_distance_fails_the_diversity_job(spark, tmp_path):
    d = _edge(spark, tmp_path, [
        ("Reef", 36.0, -121.0, 2025, "2025-07-01", 20.0, 1, "Wire Weed", 3, None, 0.0),
    ])
    with pytest.raises(Exception, match="zero surveyed distance"):
        diversity.species_abundance_2025(spark, d).collect()
    # The all-years variant tolerates it: NULL extrapolation, nothing added.
    multi = diversity.multi_year_site_diversity(spark, d).collect()
    assert [(r.site_name, r.species_richness) for r in multi] == [("Reef", 0)]


def test_padded_giant_kelp(spark, tmp_path):
    d = _edge(spark, tmp_path, [
        ("Reef", 36.0, -121.0, 2025, "2025-07-01", 20.0, 1, "\tGiant Kelp\xa0", 1, 5, 30.0),
        ("Reef", 36.0, -121.0, 2025, "2025-07-01", 20.0, 1, "Wire Weed", 5, None, 30.0),
    ])
    assert density.kelp_transect_density(spark, d).count() == 1
    ab = {r.species: r.normalized_amount for r in diversity.species_abundance_2025(spark, d).collect()}
    # A padded code is its own, non-canopy species: its count is used, not stipes.
    assert ab == {"\tGiant Kelp\xa0": 1.0, "Wire Weed": 5.0}


def test_null_species_counts_in_index_not_richness(spark, tmp_path):
    d = _edge(spark, tmp_path, [
        ("Reef", 36.0, -121.0, 2025, "2025-07-01", 20.0, 1, "Wire Weed", 5, None, 30.0),
        ("Reef", 36.0, -121.0, 2025, "2025-07-01", 20.0, 1, "Horn Weed", 5, None, 30.0),
        ("Reef", 36.0, -121.0, 2025, "2025-07-01", 20.0, 1, None, 5, None, 30.0),
    ])
    r = diversity.biodiversity_mart(spark, d).first()
    assert (r.shannon_index, r.species_richness, r.pielou_evenness) == (1.0986, 2, 1.5849)


def test_region_breaks(spark, tmp_path):
    rows = [("North", 37.83, -122.0, 2025, "2025-07-01", 20.0, 1, "Wire Weed", 5, None, 30.0)] * 6
    rows.append(("Nowhere", None, -122.0, 2025, "2025-07-01", 20.0, 1, "Wire Weed", 5, None, 30.0))
    d = _edge(spark, tmp_path, rows)
    got = {r.site_name: r.ca_region for r in diversity.biodiversity_mart(spark, d).collect()}
    assert got == {"North": "Northern", "Nowhere": "Southern"}


def test_unique_rule_counts_repeated_values(spark):
    from tidepool.operators.quality import unique, validate
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "site_name string")
    r = validate({"sites": df}, [unique("sites", "site_name")]).first()
    assert (r.failures, r.status) == (1, "error")


def test_empty_sources_give_empty_marts(spark, tmp_path, scratch_dir):
    d = _edge(spark, tmp_path, [])
    assert density.kelp_site_year_mart(spark, d, scratch_dir).count() == 0
    assert diversity.biodiversity_mart_2025(spark, d, scratch_dir).count() == 0
    report = quality.survey_quality_report(spark, d).collect()
    assert len(report) == 37 and all(r.status == "pass" for r in report)


def test_backfill_replaces_only_chosen_years(spark, golden, scratch_dir):
    root = scratch_dir
    density.kelp_site_year_mart(spark, golden, root)
    out = density.density_mart_year_backfill(spark, golden, years=(2025,), table_root=root)
    assert {r.survey_year for r in out.collect()} == {2025}
    from tidepool.sources.tables import read_table
    stored = read_table(spark, os.path.join(root, "kelp_site_year_mart"))
    assert stored.count() == 6
    assert stored.where(F.col("survey_year") == 2016).count() == 1


def test_refresh_switches_marts_only_when_every_model_succeeds(spark, golden, tmp_path):
    from tidepool.plans import refresh
    root = str(tmp_path / "tables")
    counts = {r.model: (r.kind, r.row_count)
              for r in refresh.refresh_all_models(spark, golden, root).collect()}
    assert counts["kelp_site_year_mart"] == ("table", 6)
    assert counts["biodiversity_mart_2025"] == ("table", 5)
    assert counts["ca_observations"] == ("view", 12)
    assert spark.sql("SELECT count(*) AS n FROM site_shannon_2025").first().n == 4
    # A 2025 row with a zero distance makes the diversity models fail.
    bad = _edge(spark, tmp_path / "bad", CA_ROWS + [
        ("Reef", 36.0, -121.0, 2025, "2025-07-01", 20.0, 1, "Wire Weed", 3, None, 0.0)])
    with pytest.raises(Exception):
        refresh.refresh_all_models(spark, bad, root)
    from tidepool.sources.tables import read_table
    assert read_table(spark, os.path.join(root, "kelp_site_year_mart")).count() == 6
    assert read_table(spark, os.path.join(root, "biodiversity_mart_2025")).count() == 5

"""Properties of the diversity indices on generated communities.

Each generated community is a small set of sites with positive abundances
(made up for the test); the properties must hold within rounding.
"""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st

from tidepool.operators import diversity

SPECIES = ["Giant Kelp", "Torn Kelp", "Wire Weed", "Horn Weed", "Acid Weed", None]

community = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C"]),
              st.sampled_from(SPECIES),
              st.floats(min_value=0.01, max_value=1e4, allow_nan=False)),
    min_size=1, max_size=20)


def _abundance(spark, rows, scale=1.0):
    # One row per site and species, as the abundance step produces.
    merged = {}
    for site, sp, a in rows:
        merged[(site, sp)] = merged.get((site, sp), 0.0) + a
    data = [(s, 2025, "CA", sp, a * scale) for (s, sp), a in merged.items()]
    return spark.createDataFrame(
        data, "site_name string, year bigint, state string, species string, normalized_amount double")


def _indices(df):
    out = diversity.with_evenness(diversity.diversity_indices(df))
    return {r.site_name: r for r in out.collect()}


def _brute(rows):
    merged = {}
    for site, sp, a in rows:
        merged.setdefault(site, {})
        merged[site][sp] = merged[site].get(sp, 0.0) + a
    out = {}
    for site, sp_a in merged.items():
        total = sum(sp_a.values())
        h = -sum(a / total * math.log(a / total) for a in sp_a.values())
        out[site] = (h, len([s for s in sp_a if s is not None]))
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=community, scale=st.sampled_from([1.0, 3.0, 1e-3]))
def test_indices_bounds_and_invariance(spark, rows, scale):
    got = _indices(_abundance(spark, rows))
    scaled = _indices(_abundance(spark, rows, scale))
    reordered = _indices(_abundance(spark, list(reversed(rows))).repartition(3))
    want = _brute(rows)
    assert set(got) == set(want)
    for site, (h, richness) in want.items():
        r = got[site]
        assert r.species_richness == richness
        assert abs(r.shannon_index - h) <= 5e-5 + 1e-9
        assert r.shannon_index >= 0.0 and math.copysign(1.0, r.shannon_index) == 1.0
        if richness >= 1 and None not in [sp for s, sp, _ in rows if s == site]:
            assert r.shannon_index <= math.log(richness) + 1e-4
            assert 1.0 - 1e-4 <= r.hill_1d <= richness + 1e-3
        assert abs(scaled[site].shannon_index - r.shannon_index) <= 1e-4
        assert reordered[site].shannon_index == pytest.approx(r.shannon_index, abs=1e-4)
        if r.species_richness <= 1:
            assert r.pielou_evenness == 0.0

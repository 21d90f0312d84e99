"""Nearest known sites and the yearly kelp index against plain Python over the same rows."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from tests.test_added import WS
from tidepool.operators.nearest import nearest_places
from tidepool.plans import audits, landing


def metres(a: tuple, b: tuple) -> float:
    (p, q), (r, s) = [tuple(map(math.radians, x)) for x in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1.0, math.sqrt(h)))


def letters(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_places_anywhere(spark):
    rng = random.Random(6)
    spot = lambda: (rng.choice([rng.uniform(-90, 90), rng.uniform(36, 36.01), 90.0]), rng.choice([rng.uniform(-180, 180), rng.uniform(-122, -121.99), 180.0, -180.0]))
    places = [(rng.choice("ab"), f"p{i}", *spot()) for i in range(120)] + [("a", "twin", 36.0, -122.0), ("a", "Twin", 36.0, -122.0), ("a", None, 0.0, 0.0), ("b", "x", None, 0.0)]
    points = [(rng.choice("ab"), f"q{i}", *spot()) for i in range(150)] + [("a", "q", 36.0, -122.0), ("c", "q", 1.0, 1.0), ("a", "z", 1.0, None)]
    table = lambda rows, name: spark.createDataFrame(rows, f"state string, {name} string, latitude double, longitude double")
    got = {(r["state"], r.point): (r.place, r.distance_m) for r in nearest_places(table(points, "point"), table(places, "place"), "state", "point", "place").collect()}
    known = [p for p in places if None not in p]
    asked = [p for p in points if None not in p and p[0] != "c"]
    assert set(got) == {p[:2] for p in asked}
    for state, name, *at in asked:
        place, distance = got[state, name]
        want = min(metres(at, p[2:]) for p in known if p[0] == state)
        assert distance == pytest.approx(want, rel=1e-9, abs=0.2)
    assert got["a", "q"] == ("Twin", 0.0)


def test_filed_places_are_never_broadcast(spark, tmp_path, capsys):
    # A small file whose rows, filed in cubes of every size, are many times as large.
    for name in ("point", "place"):
        spark.range(500).selectExpr("'a' state", f"string(id) {name}", "id / 10.0D latitude", "id / 7.0D longitude").write.parquet(f"{tmp_path}/{name}")
    points, places = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("point", "place"))
    nearest_places(points, places, "state", "point", "place").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_uploaded_site_matches(spark, tmp_path, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {(r["state"], r.site_name): r for r in landing.uploaded_site_matches(spark, data_dir, str(tmp_path)).collect()}
    unknown = {(r["state"], r.site_name) for r in landing.landed_unknown_sites(spark, data_dir).collect()}
    assert set(got) == unknown and unknown
    known = defaultdict(list)
    for r in audits.west_coast_site_registry(spark, data_dir).collect():
        if None not in (r.site_name, r.latitude, r.longitude):
            known[r["state"]].append(r)
    plain = lambda name: WS.sub("", " ".join(name.split())).lower()
    for (state, name), r in got.items():
        if r.latitude is None or not known[state]:
            assert (r.nearest_site, r.distance_m, r.last_survey_year, r.letters_apart) == (None,) * 4
            continue
        far = {s.site_name: metres((r.latitude, r.longitude), (s.latitude, s.longitude)) for s in known[state]}
        assert r.distance_m == pytest.approx(min(far.values()), rel=1e-9, abs=1e-3)
        assert far[r.nearest_site] == pytest.approx(r.distance_m, rel=1e-9, abs=1e-3)
        assert r.last_survey_year == next(s.last_survey_year for s in known[state] if s.site_name == r.nearest_site)
        assert r.letters_apart == letters(plain(name), plain(r.nearest_site))


def check_index(cells: dict[tuple, float], got: dict[int, tuple]) -> None:
    """Fit by scaling sites and years in turn, and compare."""
    kelp = {s for (s, _), d in cells.items() if d > 0}
    cells = {k: d for k, d in cells.items() if k[0] in kelp}
    years, names = sorted({y for _, y in cells}), sorted(kelp)
    seen, value = np.zeros((len(names), len(years))), np.zeros((len(names), len(years)))
    for (s, y), d in cells.items():
        seen[names.index(s), years.index(y)], value[names.index(s), years.index(y)] = 1, d
    assert set(got) == set(years)
    for i, y in enumerate(years):
        assert got[y][:2] == (seen[:, i].sum(), pytest.approx(value[:, i].sum() / seen[:, i].sum()))
    linked, todo = set(), [next(i for i in range(len(years)) if value[:, i].any())]
    while todo:
        i = todo.pop()
        linked.add(i)
        todo += [j for j in range(len(years)) if j not in linked and (value[:, i] * value[:, j]).any()]
    if len(linked) < (value.sum(axis=0) > 0).sum():
        assert all(g[2] is None for g in got.values())
        return
    level = np.ones(len(years))
    for _ in range(20_000):
        site = value.sum(axis=1) / (seen @ level)
        level = value.sum(axis=0) / (site @ seen)
    first = level[value.any(axis=0)][0]
    assert [got[y][2] for y in years] == pytest.approx((level / first).tolist(), rel=1e-6, abs=1e-9)

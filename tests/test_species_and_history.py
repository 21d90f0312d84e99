"""Species-level and history jobs against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from itertools import combinations
from statistics import median

import pytest

from tests.compare import assert_same_rows, rows_of, spark_rows
from tests.test_added import RECODE, WS
from tidepool.operators import communities
from tidepool.plans import audits, diversity, species
from tidepool.plans.reconcile import reconcile_tables
from tidepool.sources.tables import raw_union


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, tmp_path_factory):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    root = str(tmp_path_factory.mktemp("tables"))
    tidy = reconcile_tables(spark, data_dir, root)
    return data_dir, root, [r.asDict() for r in raw_union(spark, data_dir).collect()], tidy, [r.asDict() for r in raw_union(spark, tidy).collect()]


def plain_density(rows: list[dict]) -> dict[tuple, list]:
    out = {}
    for r in rows:
        name = None if r["Classcode"] is None else WS.sub("", r["Classcode"])
        key = (r["state"], r["Site"], r["Latitude"], r["Longitude"], r["Year"],
               None if r["Date"] is None else dt.date.fromisoformat(r["Date"]), r["Transect"], r["Depth_ft"], RECODE.get(name, name))
        g = out.setdefault(key, [0, None, None, None, None])
        add = lambda i, v: g.__setitem__(i, v if g[i] is None else g[i] if v is None else g[i] + v)
        scaled = lambda v: None if v is None or not r["Distance"] else v / r["Distance"] * 30
        add(0, 1), add(1, r["Amount"]), add(2, scaled(r["Amount"])), add(3, scaled(r["Stipes"]))
        g[4] = max((d for d in (g[4], r["Distance"]) if d is not None), default=None)
    return out


def test_density_by_species(spark, tables):
    data_dir, _, rows, _, _ = tables
    got = spark_rows(species.transect_effort_corrected_density_by_species(spark, data_dir))
    assert_same_rows(got, rows_of([(*k, *v) for k, v in plain_density(rows).items()]))


def test_multi_species_mart(spark, tables):
    data_dir, root, _, tidy, rows = tables
    total = lambda values: sum(v for v in values if v is not None) if any(v is not None for v in values) else None
    visits, found = defaultdict(set), defaultdict(list)
    for key, measures in plain_density(rows).items():
        site_year, visit = (key[0], key[1], key[4]), (key[5], key[6])
        visits[site_year].add(visit)
        if measures[1] and measures[1] > 0 and key[8] is not None:
            found[*site_year, key[8]].append((visit, *measures[1:4]))
    known = defaultdict(set)
    for state, _, year, name in found:
        if year is not None and year >= 2018:
            known[state].add(name)
    place = {(r.state, r.site_name): (r.latitude, r.longitude) for r in audits.west_coast_site_registry(spark, tidy).collect() if r.site_name is not None}
    want = []
    for sy, seen in visits.items():
        where = place.get(sy[:2], (None, None))
        for name in {k[3] for k in found if k[:3] == sy}:
            of = found[*sy, name]
            counted = {v for v, _, c, _ in of if c is not None}
            count = total([c for _, _, c, _ in of])
            want.append((*sy, name, *where, len(seen), len({v for v, *_ in of}), sum(n for _, n, _, _ in of), count,
                         total([s for *_, s in of]), count / len(counted) if counted else None, False))
        if sy[2] is not None and sy[2] >= 2018:
            want += [(*sy, name, *where, len(seen), 0, 0, 0.0, 0.0, 0.0, True) for name in known[sy[0]] if (*sy, name) not in found]
    assert_same_rows(spark_rows(species.multi_species_density_mart(spark, data_dir, root)), rows_of(want))


def test_effort_by_depth(spark, tables):
    data_dir, _, rows, _, _ = tables
    groups = defaultdict(list)
    for r in rows:
        groups[r["state"], r["Site"], r["Year"], None if r["Date"] is None else dt.date.fromisoformat(r["Date"]), r["Transect"], r["Depth_ft"]].append(r)
    depths = Counter(k[:5] for k in groups)
    want = [(*k, len(g), max((r["Distance"] for r in g if r["Distance"] is not None), default=None),
             sorted({WS.sub("", r["Classcode"]) for r in g if r["Classcode"] is not None and (r["Amount"] or 0) > 0}), depths[k[:5]])
            for k, g in groups.items()]
    assert_same_rows(spark_rows(species.transect_visit_effort_by_depth(spark, data_dir)), rows_of(want))


def test_richness_is_the_mean_over_all_sets_of_visits(spark, tables):
    _, _, _, tidy, rows = tables
    seen = defaultdict(lambda: defaultdict(set))
    for r in rows:
        if r["Date"] is not None and r["Transect"] is not None:
            held = seen[r["state"], r["Site"], r["Year"]][r["Date"], r["Transect"]]
            name = RECODE.get(r["Classcode"], r["Classcode"])
            if (r["Amount"] or 0) > 0 and name not in (None, "No Blade Kelp"):
                held.add(name)
    want = []
    for key, held in seen.items():
        if len(held) <= 12:
            sets = [len(set().union(*c)) for c in combinations(held.values(), 3)]
            want.append((*key, len(held), len(set().union(*held.values())), sum(sets) / len(sets) if sets else None))
    got = communities.richness_at_effort(raw_union(spark, tidy), 3).where("visits <= 12")
    assert_same_rows(spark_rows(got), rows_of(want))


def plain_uniqueness(shares: list[tuple]) -> list[tuple]:
    out = []
    for state in {s for s, *_ in shares}:
        sites = defaultdict(dict)
        for s, site, name, p in shares:
            if s == state:
                sites[site][name] = p**0.5
        names = {n for held in sites.values() for n in held}
        mean = {n: sum(held.get(n, 0) for held in sites.values()) / len(sites) for n in names}
        apart = {site: sum((held.get(n, 0) - mean[n]) ** 2 for n in names) for site, held in sites.items()}
        whole = sum(apart.values())
        out += [(state, site, d, d / whole if whole > 1e-20 else None) for site, d in apart.items()]
    return out


def test_community_uniqueness(spark, tables):
    data_dir = tables[0]
    shares = [(r.state, r.site_name, r.species, r.p) for r in diversity.species_relative_abundance_2025(spark, data_dir).collect()]
    got = spark_rows(species.site_community_uniqueness_2025(spark, data_dir))
    assert_same_rows(got, rows_of(plain_uniqueness(shares)))


def test_equal_communities_have_no_contribution(spark):
    # Made-up shares: one state with a single site, one with three equal ones.
    shares = [("A", "x", "k", 0.3), ("A", "x", None, 0.7)] + [("B", s, n, p) for s in "xyz" for n, p in (("k", 0.1), ("l", 0.9))]
    got = communities.community_uniqueness(spark.createDataFrame(shares, "state string, site_name string, species string, p double"))
    assert {(r.deviation, r.contribution) for r in got.collect()} == {(0.0, None)}

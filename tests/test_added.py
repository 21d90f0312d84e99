"""Jobs without a SQL statement, checked against a plain-Python computation."""

from __future__ import annotations

import math
import os
import re

import duckdb

from tests.compare import assert_same_rows, rows_of, spark_rows
from tidepool.plans import reports

# Unicode White_Space: \t-\r, space, NEL, no-break space and the Z separators.
_WS_CHARS = "\\t\\n\\x0b\\x0c\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
WS = re.compile(f"^[{_WS_CHARS}]+|[{_WS_CHARS}]+$")
RECODE = {"Southern Sea Palm (<30)": "Southern Sea Palm", "Southern Sea Palm (>30)": "Southern Sea Palm"}


def _turnover(rows):
    years, present = {}, {}
    for state, site, year, code, amount in rows:
        if site is None or year is None:
            continue
        years.setdefault((state, site), set()).add(year)
        if code is not None and amount is not None and amount > 0:
            sp = WS.sub("", code)
            sp = RECODE.get(sp, sp)
            present.setdefault((state, site, year), set()).add(sp)
    out = []
    for (state, site), ys in years.items():
        ys = sorted(ys)
        for prev, cur in zip(ys, ys[1:]):
            a = present.get((state, site, cur), set())
            b = present.get((state, site, prev), set())
            shared, gained, lost = len(a & b), len(a - b), len(b - a)
            total = shared + gained + lost
            jac = None if total == 0 else math.floor(shared / total * 1e4 + 0.5) / 1e4
            out.append((state, site, cur, prev, gained, lost, shared, jac))
    return out


def test_site_species_turnover(spark):
    for sample in ("sf0.01", "odd"):
        data_dir = os.path.join(os.environ["TEST_DATA_DIR"], sample)
        con = duckdb.connect()
        rows = []
        for state, table in (("CA", "algae_ca"), ("OR", "algae_or"), ("WA", "algae_wa")):
            rows += [(state, *r) for r in con.execute(
                "SELECT Site, Year, Classcode, Amount FROM read_parquet(?)",
                [os.path.join(data_dir, f"{table}.parquet")]).fetchall()]
        want = _turnover(rows)
        got = spark_rows(reports.site_species_turnover(spark, data_dir))
        assert_same_rows(got, rows_of(want))


def test_density_quantiles_within_rank_tolerance(spark):
    # Transect densities and regions are checked against SQL elsewhere; here
    # only the quantiles are checked, against a sort of each group's values.
    from tidepool.plans import density

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    regions = {r.site_name: r.ca_region
               for r in density.ca_region_assignment(spark, data_dir).collect()}
    groups = {}
    for r in density.kelp_transect_density(spark, data_dir).collect():
        if r.stipes_per_meter is not None:
            key = (regions.get(r.site_name, "Southern") if r.site_name is not None
                   else "Southern", r.survey_year)
            groups.setdefault(key, []).append(r.stipes_per_meter)
    got = {(r.ca_region, r.survey_year): r
           for r in reports.density_quantiles_by_region_year(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for key, vals in groups.items():
        vals.sort()
        r, n = got[key], len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (key, q, v)
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n), (key, q, v)

"""Exact largest inner products equal sorting all of them."""

from __future__ import annotations

import numpy as np
import pytest

from tidepool.llm import top_k
from tidepool.llm.top_k import SortedLists, largest_products

SCHEMA = "vec_id long, embedding array<long>"


def plain_best(rows: list[tuple], asked: list[tuple], k: int) -> set[tuple]:
    out = set()
    rows = [r for r in rows if r[0] is not None and r[1] is not None and None not in r[1]]
    for own, q in asked:
        scored = sorted((-sum(a * b for a, b in zip(q, v, strict=True)), i) for i, v in rows if i != own and len(v) == len(q))
        out |= {(own, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)}
    return out


@pytest.mark.parametrize("block", [7, 1000])
def test_equals_sorting(spark, monkeypatch, block):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", block)
    monkeypatch.setattr(top_k, "BLOCK_QUERIES", block)
    rng = np.random.default_rng(4)
    rows = [(i, rng.integers(-4, 5, 6).tolist()) for i in range(150)]
    rows += [(200, [0] * 6), (201, rows[0][1]), (202, rows[0][1]), (203, [3, 4]), (204, [1, -1]), (205, [9]), (206, []), (300, [1 << 30] * 6)]
    vectors = spark.createDataFrame([*rows, (400, None), (401, [1, None, 2, 3, 4, 5]), (None, [1] * 6)], SCHEMA).selectExpr("*", "1 score", "2 id")
    asked = [r for r in rows if r[0] % 4 == 0 or r[0] in (203, 205, 206)]
    got = largest_products(vectors, vectors.where("vec_id % 4 = 0 or vec_id in (203, 205, 206)"), 5)
    assert {tuple(r) for r in got.collect()} == plain_best(rows, asked, 5)
    assert largest_products(vectors.limit(0), vectors, 5).count() == 0


def test_stops_before_the_ends_of_the_lists():
    rng = np.random.default_rng(1)
    vectors = np.round(rng.exponential(20, (5000, 3)) ** 2).astype(float)
    lists = SortedLists(np.arange(5000), vectors)
    scored = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            scored.append(len(self))
            return np.asarray(self) @ other

    lists.vectors = vectors.view(Counted)
    ids, scores = lists.best(-1, np.array([1.0, 2.0, 1.0]), 5)
    assert sorted(scores)[::-1] == sorted(vectors @ [1.0, 2.0, 1.0])[:-6:-1]
    assert sum(scored) < 2500


def test_sums_beyond_floating_point_are_exact(spark):
    big = (1 << 31) - 1
    vectors = spark.createDataFrame([(1, [big, 1]), (2, [big, 2]), (3, [big, 3])], SCHEMA)
    got = [tuple(r) for r in largest_products(vectors, vectors.where("vec_id = 1"), 5).orderBy("rank").collect()]
    assert got == [(1, 1, 3, big * big + 3), (1, 2, 2, big * big + 2)]

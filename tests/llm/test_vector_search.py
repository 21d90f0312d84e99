"""Neighbours found against brute force."""

from __future__ import annotations

import numpy as np

from tidepool.llm.vector_search import CentroidGraph, balanced_centroids, nearest_neighbours


def test_centroids_are_balanced_and_found():
    rng = np.random.default_rng(0)
    points = np.concatenate([rng.normal(size=(3000, 8)), np.ones((900, 8))])
    centres = balanced_centroids(points, 40)
    assert len(centres) >= len(points) / 40 / 4
    graph = CentroidGraph(centres)
    hits = 0
    for q in points[:100]:
        want = np.argsort(((centres - q) ** 2).sum(axis=1))[:5]
        hits += len({i for _, i in graph.nearest(q, 5)} & set(want.tolist()))
    assert hits >= 450


def test_centroids_of_separate_groups_are_found():
    rng = np.random.default_rng(1)
    for groups, each in ((40, 30), (60, 12), (5, 200)):
        centres = (100 * rng.normal(size=(groups, 1, 16)) + rng.normal(size=(groups, each, 16))).reshape(-1, 16)
        graph = CentroidGraph(centres)
        for q in centres[::7] + 0.1:
            want = np.argsort(((centres - q) ** 2).sum(axis=1))[:5]
            assert len({i for _, i in graph.nearest(q, 5)} & set(want.tolist())) >= 4


def test_table(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(2500, 12)).tolist()
    vectors[100:400] = [vectors[7]] * 300  # made-up copies of one vector
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    rows += [(9000, None, "x"), (9100, [0.0] * 12, "x"), (9200, [float("nan")] * 12, "x"), (9300, [None] * 12, "x"), (9400, [1.0], "x"), (None, vectors[0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    got: dict[int, list] = {}
    for r in nearest_neighbours(table, table.where("vec_id % 100 = 0"), 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    exact = np.array(vectors, np.float32).astype(float)
    found = 0
    for q in range(0, 2500, 100):
        far = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(len(far)), far)) if i != q][:10]
        assert [r for r, _, _ in got[q]] == list(range(1, 11))
        assert np.allclose([s for _, _, s in got[q]], [far[i] for _, i, _ in got[q]], rtol=1e-12)
        found += len(set(want) & {i for _, i, _ in got[q]})
    assert [i for _, i, _ in got[100]] == [7, *range(101, 110)]
    assert set(got) == set(range(0, 2500, 100)) and found >= 0.9 * 250
    assert nearest_neighbours(table.limit(0), table, 10).count() == 0


def test_lone_vectors_and_small_groups_get_all_answers(spark):
    rng = np.random.default_rng(5)
    lone = 1000 * rng.normal(size=(40, 12))
    groups = (300 * rng.normal(size=(100, 1, 12)) + 0.01 * rng.normal(size=(100, 4, 12))).reshape(-1, 12)
    points = np.concatenate([lone, groups, rng.normal(size=(1500, 12))])
    table = spark.createDataFrame([(i, v) for i, v in enumerate(points.tolist())], "vec_id long, embedding array<double>")
    got: dict[int, set] = {}
    for r in nearest_neighbours(table, table.where("vec_id < 440"), 10).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    assert [len(got.get(q, ())) for q in range(440)] == [10] * 440
    found = 0
    for q in range(440):
        far = ((points - points[q]) ** 2).sum(axis=1)
        found += len(got[q] & set(np.argsort(far)[1:11].tolist()))
    assert found >= 0.9 * 4400
    few = nearest_neighbours(table.where("vec_id < 7"), table.where("vec_id < 7"), 10)
    assert few.count() == 7 * 6

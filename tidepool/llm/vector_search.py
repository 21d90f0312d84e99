"""Nearest neighbours with balanced posting lists around centroids.

Centroids come from a bounded sample, splitting clusters until none is much larger than
the others. Every vector is filed under its nearest centroid, and under others that are
nearly as close. A query walks a graph of the centroids, held in memory by each task, to
the nearest ones, reads lists until they hold many more vectors than are wanted, and
then those whose centroid is not much farther. Lists and queries meet by list number;
equal vectors are stored once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.storage import stored

#: Vectors the centroids are learnt from, at most; all vectors are indexed.
SAMPLE = 40_000
#: Vectors of a list that one task compares; longer lists are dealt over several.
LIST_ROWS = 20_000
#: A query's lists hold this many times the wanted vectors before distance ends the search,
#: and are this many at least.
AMPLE, LEAST_LISTS = 10, 8


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def balanced_centroids(sample: np.ndarray, most: int, seed: int = 0) -> np.ndarray:
    """Centres of clusters that hold at most ``most`` vectors of the sample each, unless those are equal."""
    rng = np.random.default_rng(seed)
    done, todo = [], [sample]
    while todo:
        points = todo.pop()
        if len(points) <= most:
            done.append(points.mean(axis=0))
            continue
        centres = points[rng.choice(len(points), min(64, -(-len(points) // most) + 1), replace=False)]
        for _ in range(6):
            own = _nearest(points, centres)
            held = np.bincount(own, minlength=len(centres))
            sums = np.zeros_like(centres)
            np.add.at(sums, own, points)
            centres = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centres)
        own = _nearest(points, centres)
        parts = [points[own == i] for i in np.unique(own)]
        if len(parts) == 1:
            half = len(points) // 2
            parts = [] if (points == points[0]).all() else [points[:half], points[half:]]
            done += [points[0]] if not parts else []
        todo += parts
    return np.array(done)


class CentroidGraph:
    """Centroids linked to their nearest others, searched best-first from a few starts.

    Groups of centroids far from all others may have no links to them. So every centroid
    is a start or has one among its nearest, and a search begins near its goal.
    """

    def __init__(self, centres: np.ndarray, links: int = 24):
        self.centres = centres
        squares = (centres**2).sum(axis=1)
        self.links, starts = [], set()
        for start in range(0, len(centres), 1024):
            far = squares - 2 * centres[start : start + 1024] @ centres.T
            take = min(links + 1, len(centres))
            self.links += np.argpartition(far, sorted({min(8, take - 1), take - 1}), axis=1)[:, :take].tolist()
        for i, near in enumerate(self.links):
            if starts.isdisjoint(near[:8]):
                starts.add(i)
        for i, near in enumerate([list(n) for n in self.links]):
            for j in near:
                self.links[j].append(i)
        self.starts = sorted(starts)

    def nearest(self, point: np.ndarray, most: int) -> list[tuple[float, int]]:
        """(distance, number) of about the ``most`` nearest centroids, nearest first."""
        width = 2 * most
        seen = set(self.starts)
        far = np.sqrt(((self.centres[self.starts] - point) ** 2).sum(axis=1)).tolist()
        open_ = list(zip(far, self.starts, strict=True))
        heapq.heapify(open_)
        best = [(-d, i) for d, i in heapq.nsmallest(width, open_)]
        heapq.heapify(best)
        while open_:
            distance, i = heapq.heappop(open_)
            if len(best) >= width and distance > -best[0][0]:
                break
            new = list({j for j in self.links[i] if j not in seen})
            if not new:
                continue
            seen.update(new)
            for d, j in zip(np.sqrt(((self.centres[new] - point) ** 2).sum(axis=1)).tolist(), new, strict=True):
                if len(best) < width or d < -best[0][0]:
                    heapq.heappush(open_, (d, j))
                    heapq.heappush(best, (-d, j))
                    if len(best) > width:
                        heapq.heappop(best)
        return sorted((-d, i) for d, i in best)[:most]


def _filed(points: np.ndarray, centres: np.ndarray, copies: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and distances of the ``copies`` nearest centroids of each point, in no order."""
    far = np.sqrt(np.maximum(0, (points**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * points @ centres.T))
    take = min(copies, len(centres))
    near = np.argpartition(far, take - 1, axis=1)[:, :take]
    return near, np.take_along_axis(far, near, axis=1)


def lists_to_read(graph: CentroidGraph, held: np.ndarray, point: np.ndarray, probes: int, ratio: float, ample: int) -> list[int]:
    """The lists a query looks into; together they hold ``ample`` vectors, or all there are.

    ``held`` counts each vector once, under its nearest centroid.
    """
    near = graph.nearest(point, probes)
    far, lists = np.array([d for d, _ in near]), np.array([i for _, i in near])
    sums = np.cumsum(held[lists])
    if sums[-1] < ample:
        lists = np.argsort(((graph.centres - point) ** 2).sum(axis=1), kind="stable")
        return lists[: np.searchsorted(np.cumsum(held[lists]), ample) + 1].tolist()
    enough = np.searchsorted(sums, ample)
    return lists[(far <= ratio * far[enough] + 1e-9) | (np.arange(len(lists)) < LEAST_LISTS)].tolist()


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
    probes: int = 128, probe_ratio: float = 1.6, copies: int = 4, copy_ratio: float = 1.1,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and Euclidean ``score`` of each query's k nearest vectors found.

    Both tables have ``id_col`` and ``vector_col``. A query's own row, by id, is no
    answer; ties go to the smaller id. Rows with a NULL id, and vectors that are NULL,
    zero, hold NULL or non-finite components, or are not of the most common length take
    no part. Each query has k answers if there are as many other vectors. It looks into the
    nearest lists that hold many times k vectors, and into others, up to ``probes`` in all,
    whose centroid is within ``probe_ratio`` of the farthest of these; a vector is filed
    under at most ``copies`` centroids within ``copy_ratio``.
    """
    spark = vectors.sparkSession
    clean = lambda df: df.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("v")).where(
        "id is not null and v is not null and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(v, x -> x <> 0)")
    rows, asked = clean(vectors), clean(queries)
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = common["n"] if common else 0
    rows, asked = rows.where(F.size("v") == length), asked.where(F.size("v") == length)

    # One row for each distinct vector, with as many of its smallest ids as an answer can need.
    smallest = Window.partitionBy("v").orderBy("id")
    distinct = stored(rows.withColumn("r", F.row_number().over(smallest)).where(F.col("r") <= k + 1)
                      .groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    number = distinct.count()
    if not number:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    share = min(1.0, SAMPLE / number)
    sample = distinct.select("v").sample(share * 0.95 if share < 1 else 1.0, seed=1).limit(SAMPLE).toArrow()["v"].combine_chunks()
    sample = _matrix(sample) if len(sample) else np.array([distinct.first()["v"]])
    centres = balanced_centroids(sample, max(16, int(len(sample) ** 0.5 / 2)))
    shared = spark.sparkContext.broadcast(centres)
    parts = max(1, -(-number * copies // (len(centres) * LIST_ROWS)))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                near, own = _filed(_matrix(part.column(0)), shared.value, copies)
                row, column = np.nonzero(own <= copy_ratio * own.min(axis=1, keepdims=True) + 1e-9)
                chosen = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(near[row, column]), *chosen.columns], names=["list", "v", "ids"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                near, own = _filed(_matrix(batch.column(0).slice(start, 2000)), shared.value, copies)
                held += np.bincount(near[np.arange(len(near)), own.argmin(axis=1)], minlength=len(held))
        lists = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(lists), pa.array(held[lists])], names=["list", "held"])

    sizes = distinct.select("v").mapInArrow(count, "list long, held long").groupBy("list").agg(F.sum("held").alias("held")).toArrow()
    held = np.zeros(len(centres), np.int64)
    held[sizes["list"].to_numpy()] = sizes["held"].to_numpy()

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = CentroidGraph(shared.value)
        for batch in batches:
            row, lists = [], []
            for i, point in enumerate(_matrix(batch.column(0))):
                chosen = lists_to_read(graph, held, point, probes, probe_ratio, AMPLE * (k + 1))
                row += [i] * len(chosen)
                lists += chosen
            yield pa.RecordBatch.from_arrays([pa.array(lists, pa.int64()), batch.column(0).take(pa.array(row, pa.int64()))], names=["list", "q"])

    filed = distinct.mapInArrow(file, "list long, v array<double>, ids array<long>").withColumn("part", F.pmod(F.xxhash64("v"), F.lit(parts)).cast("int"))
    probed = asked.select("v").distinct().mapInArrow(probe, "list long, q array<double>").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def compare(key: tuple, held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(held) and len(asked):
            points, firsts = np.stack(held["v"].to_list()), np.array([i[0] for i in held["ids"]])
            for q in asked["q"]:
                far = np.sqrt(((points - q) ** 2).sum(axis=1))
                edge = np.partition(far, k)[k] if len(far) > k else np.inf
                near = np.flatnonzero(far <= edge)
                near = near[np.lexsort((firsts[near], far[near]))][: k + 1]
                out += [(q, far[i], held["ids"].iat[i]) for i in near]
        return pd.DataFrame(out, columns=["q", "score", "ids"])

    found = filed.groupBy("list", "part").cogroup(probed.groupBy("list", "part")).applyInPandas(compare, "q array<double>, score double, ids array<long>")
    # At most (k + 1) * (k + 1) ids for each list and distinct query.
    answers = found.select("q", F.explode(F.transform("ids", lambda i: F.struct(F.col("score"), i.alias("id")))).alias("a"))
    best = answers.groupBy("q").agg(F.slice(F.array_sort(F.collect_set("a")), 1, k + 1).alias("best"))
    own = asked.join(best, asked["v"] == best["q"]).select(
        F.col("id").alias("query_id"), F.slice(F.filter("best", lambda a: a["id"] != F.col("id")), 1, k).alias("best"))
    return own.select("query_id", F.posexplode("best").alias("at", "a")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("a.id").alias("vec_id"), F.col("a.score").alias("score"))

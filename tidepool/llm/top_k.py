"""Exact largest inner products by Fagin's threshold algorithm.

Vectors are dealt into blocks of bounded size. A block keeps, for every dimension, its
vectors sorted by that component. A query reads all these lists from the end that its own
component favours, scores every vector it meets, and stops as soon as no vector still
unseen can beat its k-th best: none can score more than the products at the places
reached. Every query meets every block; its best of each block are then ranked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.storage import stored

#: Vectors of a block, and queries that one task puts to it, about.
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 4_000


def exact_numbers(column: pa.ChunkedArray) -> np.ndarray:
    """Integer vectors as a matrix whose inner products are exact.

    Floating-point numbers are exact, and fast, as long as no sum can reach 2^53;
    larger components are kept as Python integers.
    """
    column = column.combine_chunks()
    whole = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    largest = max(abs(int(whole.min())), abs(int(whole.max()))) if whole.size else 0
    return whole.astype(np.float64 if largest**2 * whole.shape[1] < 1 << 53 else object)


class SortedLists:
    """The vectors of a block, and their order by each component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        turn = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[turn], vectors[turn]
        self.rising = np.argsort(self.vectors, axis=0, kind="stable").T.copy()

    def best(self, own: int, query: np.ndarray, k: int, first: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k largest inner products with ``query``, ties to smaller ids; never id ``own``."""
        size = len(self.ids)
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        unseen = self.ids != own
        best, scores = np.zeros(0, np.int64), np.zeros(0, query.dtype)
        done, depth = 0, min(first, size)
        while done < size:
            met = np.zeros(size, bool)
            met[self.rising[up, size - depth : size - done].ravel()] = True
            met[self.rising[down, done:depth].ravel()] = True
            if not len(up) and not len(down):
                met[:] = True  # a zero query scores 0 everywhere
            new = np.flatnonzero(met & unseen)
            unseen[new] = False
            best, scores = np.r_[best, new], np.r_[scores, self.vectors[new] @ query]
            if len(best) > k:
                edge = np.partition(scores, -k)[-k]
                near = np.flatnonzero(scores >= edge)
                near = near[np.lexsort((best[near], -scores[near]))][:k]
                best, scores = best[near], scores[near]
            reached = self.vectors[self.rising[up, size - depth], up] @ query[up] + self.vectors[self.rising[down, depth - 1], down] @ query[down]
            if len(best) == k and reached < scores.min():
                break
            done, depth = depth, min(size, 4 * depth)
        return self.ids[best], scores


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: each query's k largest inner products.

    Both tables have ``id_col`` and ``vector_col``, an array of integers. Rows with a NULL
    id or vector, or a NULL component, take no part. A vector is compared with those of its
    own length, rows with its own id left out; ties go to the smaller id. A repeated row is
    a candidate, or asks, once. With fewer than k candidates all are returned. Scores must
    fit in 64 bits.
    """
    clean = lambda df: df.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").cast("array<long>").alias("v")).where(
        "id is not null and v is not null and forall(v, x -> x is not null)").distinct()
    rows, asked = stored(clean(vectors)), stored(clean(queries))
    blocks, parts = max(1, -(-rows.count() // BLOCK_ROWS)), max(1, -(-asked.count() // BLOCK_QUERIES))
    dealt = lambda number: F.pmod(F.xxhash64("id"), F.lit(number)).cast("int")
    every = lambda number: F.explode(F.sequence(F.lit(0), F.lit(number - 1)))
    held = rows.select(F.size("v").alias("length"), dealt(blocks).alias("block"), every(parts).alias("part"), "id", "v")
    asking = asked.select(F.size("v").alias("length"), every(blocks).alias("block"), dealt(parts).alias("part"), "id", "v")

    def search(held: pa.Table, asking: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if held.num_rows and asking.num_rows:
            both = exact_numbers(pa.chunked_array([*held["v"].chunks, *asking["v"].chunks]))
            lists = SortedLists(held["id"].to_numpy(), both[: held.num_rows])
            for own, query in zip(asking["id"].to_pylist(), both[held.num_rows :], strict=True):
                ids, scores = lists.best(own, query, k)
                found += [(own, i, int(s)) for i, s in zip(ids.tolist(), scores.tolist(), strict=True)]
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    keys = ["length", "block", "part"]
    found = held.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Connected components of a distributed edge list."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.storage import stored


def spanning_stars(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For nodes 0 to size-1 joined by edges (a, b), the smallest node of each one's component."""
    label = np.arange(size)
    while len(a):
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        open_ = low != high
        a, b = a[open_], b[open_]
        np.minimum.at(label, high[open_], low[open_])
        while (label[label] != label).any():
            label = label[label]
    return label


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, from edges (``a``, ``b``).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to its smallest neighbour. Nodes with very
    many edges are reduced by partial aggregation and may be split by the join. Only
    nodes with an edge to another node are returned, roots included.
    """
    now = stored(edges.where("a <> b").selectExpr("greatest(a, b) u", "least(a, b) v").distinct())
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = now.unionByName(now.selectExpr("v u", "u v"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).selectExpr("u", "least(u, m) m")
        large = both.where("v > u").join(least, "u").selectExpr("v u", "m v").where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").selectExpr("v u", "m v").unionByName(least.selectExpr("u", "m v"))
        now = stored(small.where("u <> v").distinct())
    return now.selectExpr("u node", "v root").unionByName(now.selectExpr("v node", "v root").distinct())

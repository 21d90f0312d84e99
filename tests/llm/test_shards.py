"""Shards are gapless, keep equal texts together and have the smallest possible largest run."""

from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import combinations

from hypothesis import given
from hypothesis import strategies as st

from tidepool.llm.shards import minimax_cuts, shard_by_bytes


@given(st.lists(st.integers(1, 30), max_size=9), st.integers(1, 4))
def test_smallest_largest_run(sizes, shards):
    cuts = minimax_cuts(sizes, shards)
    largest = lambda ends: max((sum(sizes[a:b]) for a, b in zip([0, *ends], ends, strict=False)), default=0)
    every = [[*c, len(sizes)] for k in range(shards) for c in combinations(range(1, len(sizes)), k)]
    assert len(cuts) <= shards and largest(cuts) == min(map(largest, every), default=0)


def test_table(odd_docs, odd_rows, no_docs):
    rows = shard_by_bytes(odd_docs.selectExpr("*", "9 shard", "'x' size", "0 range"), 4).collect()
    assert len(rows) == len(odd_rows)
    want = sorted((str(i), len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in odd_rows)
    assert sorted((str(r.doc_id), r.size, r.text_crc32) for r in rows) == want
    slots, homes = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        homes[r.text_crc32].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(4))
    assert all(len(h) == 1 for h in homes.values())
    assert shard_by_bytes(no_docs).count() == 0


def test_a_frequent_text_leaves_the_other_shards_equal(spark):
    texts = ["the same text " * 50] * 1000 + [f"text {i} " * 40 for i in range(4000)]
    rows = shard_by_bytes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 16).collect()
    held, homes = [0] * 16, defaultdict(set)
    for r in rows:
        held[r.shard] += r.size
        homes[r.text_crc32].add(r.shard)
    assert all(len(h) == 1 for h in homes.values())
    *others, largest = sorted(held)
    assert largest >= 1000 * 701 and others[-1] <= 1.02 * others[0]

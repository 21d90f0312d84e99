"""Fingerprints and components equal a plain pairwise computation."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from tidepool.llm.components import components
from tidepool.llm.simhash import near_duplicates, near_fingerprints, trie_pairs


def plain_fingerprint(text: str | None) -> int:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", text)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_roots(nodes: list, linked) -> dict:
    root = {n: n for n in nodes}
    for a in nodes:
        for b in nodes:
            if root[a] != root[b] and linked(a, b):
                low, high = sorted((root[a], root[b]))
                root = {n: low if r == high else r for n, r in root.items()}
    return root


def test_trie_pairs_are_all_close_pairs():
    rng = random.Random(3)
    codes = sorted({rng.getrandbits(12) for _ in range(300)})
    groups = [0, 1, 90, len(codes)]
    found = {(int(a), int(b)) for x in trie_pairs(np.array(codes, np.uint64), np.array(groups), 12, 2) for a, b in zip(*x, strict=True)}
    want = {(i, j) for s, e in zip(groups, groups[1:], strict=False) for i in range(s, e) for j in range(i + 1, e)
            if (codes[i] ^ codes[j]).bit_count() <= 2}
    assert {tuple(sorted(p)) for p in found} == want


def test_fingerprints_connect_across_blocks(spark):
    rng = random.Random(5)
    seeds = [rng.getrandbits(64) for _ in range(40)]
    codes = {s ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for s in seeds for _ in range(6)} | {0, 7}
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    edges = near_fingerprints(spark.createDataFrame([(c,) for c in signed], "fingerprint long"), 3)
    got = {r.node: r.root for r in components(edges).collect()}
    mask = (1 << 64) - 1
    want = plain_roots(sorted(signed), lambda a, b: ((a & mask) ^ (b & mask)).bit_count() <= 3)
    assert {n: got.get(n, n) for n in signed} == want


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 91), (91, 90)], "a long, b long")
    assert {r.node: r.root for r in components(edges).collect()} == {**dict.fromkeys(range(41), 0), 90: 90, 91: 90}


def test_table(odd_docs, odd_rows, no_docs):
    rows = near_duplicates(odd_docs.selectExpr("*", "1 fingerprint", "2 component_id", "3 root")).collect()
    prints = {(i, t): plain_fingerprint(t) for i, t, *_ in odd_rows}
    root = plain_roots(sorted(set(prints.values())), lambda a, b: (a ^ b).bit_count() <= 3)
    first = {}
    for (i, _), p in prints.items():
        if i is not None:
            first[root[p]] = min(i, first.get(root[p], i))
    want = sorted((str(i), prints[i, t], first.get(root[prints[i, t]], -1)) for i, t, *_ in odd_rows)
    got = sorted((str(r.doc_id), r.fingerprint % (1 << 64), -1 if r.component_id is None else r.component_id) for r in rows)
    assert got == want
    assert len({c for _, _, c in want}) < len({p for _, p, _ in want})
    assert near_duplicates(no_docs).count() == 0

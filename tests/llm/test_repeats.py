"""Repeated strings are found exactly as by counting every window of the corpus."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidepool.llm import repeats
from tidepool.llm.repeats import Segmenter, repeated_starts, without_repeats

from .conftest import SCHEMA, invented_words


def windows(text: bytes, length: int) -> list[bytes]:
    return [text[i : i + length] for i in range(len(text) - length + 1)]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.text("ab\0", max_size=25), st.integers(1, 2)), min_size=1, max_size=6), st.integers(1, 9))
def test_interval_expansion(rows, length):
    texts, weights = [t.encode() for t, _ in rows], np.array([w for _, w in rows])
    counts = Counter()
    for text, weight in zip(texts, weights, strict=True):
        for w in windows(text, length):
            counts[w] += int(weight)
    want = [i + length <= len(t) and counts[t[i : i + length]] > 1 for t in texts for i in range(len(t) + 1)]
    assert repeated_starts(texts, weights, length).tolist() == want


@pytest.mark.parametrize("inner", [10, 20, 40])
def test_segments_hold_every_window_once_under_a_key_of_its_own(inner):
    rng = random.Random(4)
    texts = [bytes(rng.choices(b"abcd", k=n)) for n in (0, 7, 39, 40, 41, 300)] + [b"a" * 200, b"ab" * 90]
    start, size, key, maybe = Segmenter(40, inner).segments(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts]))
    data, seen, keys = b"".join(texts), [], {}
    for s, n, k in zip(start.tolist(), size.tolist(), key.tolist(), strict=True):
        for i in range(s, s + n):
            seen.append(data[i : i + 40])
            assert keys.setdefault(data[i : i + 40], k) == k
    for s, n in zip(start[~maybe].tolist(), size[~maybe].tolist(), strict=True):
        assert len({data[i : i + 40] for i in range(s, s + n)}) == n
    assert not maybe.all() and seen == [w for t in texts for w in windows(t, 40)]


@pytest.mark.parametrize("batch", [1 << 20, 1000, 100])
def test_table(spark, odd_rows, no_docs, monkeypatch, batch):
    monkeypatch.setattr(repeats, "BATCH_BYTES", batch)
    rng = random.Random(8)
    passage = invented_words(rng, 40)
    rows = [*odd_rows, *[(2000 + i, f"{invented_words(rng, rng.randint(0, 30))} {passage} {invented_words(rng, 20)}", None, None, 0) for i in range(25)],
            *[(3000 + n, "z" * n + "yx" * n, None, None, 0) for n in (99, 100, 101, 180)]]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 kept", "2 digest", "3 spans").repartition(4)
    counts = Counter(w for r in rows for w in windows((r[1] or "").encode(), 100))
    want = []
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for at, w in enumerate(windows(data, 100)):
            if counts[w] > 1:
                gone[at : at + 100] = True
        edges = np.flatnonzero(np.diff(np.r_[False, gone].astype(int)))
        want.append((str(i), bytes(b for b, g in zip(data, gone[:-1], strict=True) if not g), edges.reshape(-1, 2).tolist()))
    got = [(str(r.doc_id), bytes(r.kept), [[s["first"], s["last"]] for s in r.spans]) for r in without_repeats(docs, 100).collect()]
    assert sorted(got) == sorted(want)
    assert without_repeats(no_docs).count() == 0

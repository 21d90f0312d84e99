"""Benchmark matches equal a plain scan for every passage."""

from __future__ import annotations

import random
import re

import pytest

from tidepool.llm import contamination
from tidepool.llm.contamination import benchmark_matches

from .conftest import SCHEMA, invented_words

WORD = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"


def words(text: str | None) -> list[str]:
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text: str | None, items: list, window: int) -> tuple:
    doc, hit, found = words(text), set(), set()
    for item, passage in items:
        own = words(passage)
        for i in range(max(1, len(own) - window + 1) if own else 0):
            part = own[i : i + window]
            for at in range(len(doc) - len(part) + 1):
                if doc[at : at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    found.add(str(item))
    return len(doc), len(hit), sorted(found)


@pytest.fixture(scope="module")
def items():
    rng = random.Random(11)
    texts = [invented_words(rng, 30), invented_words(rng, 13), "One two", None, "", "...", "the the the the"]
    return [*enumerate(texts), (1, texts[1]), (17, texts[0])]


@pytest.mark.parametrize("block", [1 << 20, 60])
def test_table(spark, odd_rows, items, no_docs, monkeypatch, block):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block)
    rng = random.Random(2)
    long = items[0][1].split(" ")
    texts = [f"{invented_words(rng, 5)} {items[1][1].upper()}, tail", " ".join(long[3:20]), " ".join(long[3:15]), "one TWO-one-two", "the " * 9,
             " ".join(long[14:]), " ".join(long[:14])]
    rows = [*odd_rows, *[(1000 + i, t, None, None, 0) for i, t in enumerate(texts)]]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' items", "0 hits", "1 n_hit")
    out = benchmark_matches(docs.coalesce(2), spark.createDataFrame(items, "item_id long, text string"))
    got = sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in out.collect())
    assert got == sorted((str(i), *plain(t, items, 13)) for i, t, *_ in rows)
    assert benchmark_matches(no_docs, spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_empty_benchmark(spark, odd_docs):
    out = benchmark_matches(odd_docs, spark.createDataFrame([], "item_id long, text string")).collect()
    assert all(r.n_hit == 0 and r["items"] == [] for r in out) and any(r.n_words for r in out)


def test_proximity(spark):
    item = spark.createDataFrame([(1, "alpha beta gamma delta")], "item_id long, text string")
    docs = spark.createDataFrame([(0, "alpha beta new gamma delta"), (1, "delta gamma x x x beta alpha")], "doc_id long, text string")
    hits = lambda slack: [r.doc_id for r in benchmark_matches(docs, item, slack=slack).where("n_hit > 0").collect()]
    assert hits(0) == [] and hits(1) == [0]


def test_proximity_equals_a_plain_scan(spark):
    # Passages may begin or end beyond a document, next to others in the same batch.
    rng = random.Random(8)
    passage, slack = ["a", "b", "c", "d"], 1
    texts = ["", "b c d", "x b c d", "a b c", "b a d c", *[" ".join(rng.choices("abcd", k=rng.randint(3, 14))) for _ in range(200)]]

    def plain_hits(doc: list[str]) -> int:
        hit = set()
        rarest = min(range(4), key=lambda i: (frequency[passage[i]], i))
        for p in [i for i, w in enumerate(doc) if w == passage[rarest]]:
            at = p - rarest
            if all(any(0 <= q < len(doc) and doc[q] == w for q in range(at + i - slack, at + i + slack + 1)) for i, w in enumerate(passage) if i != rarest):
                hit |= set(range(max(0, at - slack), min(len(doc), at + 4 + slack)))
        return len(hit)

    frequency = {w: sum(t.split().count(w) for t in texts) for w in passage}
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").coalesce(1)
    out = benchmark_matches(docs, spark.createDataFrame([(1, "a b c d")], "item_id long, text string"), slack=slack)
    got = {r.doc_id: r.n_hit for r in out.collect()}
    assert got == {i: plain_hits(t.split()) for i, t in enumerate(texts)}
    assert sum(n > 0 for n in got.values()) > 5

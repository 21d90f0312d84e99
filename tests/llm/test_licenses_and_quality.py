"""Licence scans against plain comparisons; quality scores on texts made up for the tests."""

from __future__ import annotations

import random

from tidepool.llm import quality
from tidepool.llm.licenses import TEMPLATES, Templates, bigrams, normalised, with_licenses

from .conftest import SCHEMA, invented_words


def test_size_bounds_lose_no_template():
    rng = random.Random(1)
    known = Templates(TEMPLATES, 0.8)
    for _, text in TEMPLATES * 6:
        words = normalised(text).split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = b"other"
        words = words[rng.randint(0, 2) :] + [b"tail"] * rng.randint(0, 2)
        own = bigrams(words)
        score = max(2 * len(own & g) / (len(own) + len(g)) for g in (bigrams(normalised(t).split()) for _, t in TEMPLATES)) if own else 0
        best = known.best(words)
        assert (best[0] if best else 0) == (score if score >= 0.8 else 0)


def test_statements_anywhere_in_a_text():
    known, filler = Templates(TEMPLATES, 0.8), "some words of the text that go on " * 40
    assert known.scan("Copyright 2020 Ada Lovelace. Licensed under the MIT License.") == {"MIT": 1.0}
    for name, text in TEMPLATES:
        assert known.scan(f"{filler}{text} {filler}") == {name: 1.0}
    both = known.scan(f"{filler}Licensed under the MIT License. {filler}Licensed under the Mozilla Public License, version 2.0. {filler}")
    assert both == {"MIT": 1.0, "MPL-2.0": 1.0}
    assert known.scan(filler + "the license of the software is under the terms") == {}


def test_licence_table(spark, odd_docs, odd_rows, no_docs):
    grant = TEMPLATES[3][1].replace(" of ", " of\n")
    rows = [*odd_rows, (5000, f"Text.\nReleased under the MIT License.\n{'word ' * 99}", "", "", 0), (5001, f"Intro\n\n{grant}\n\nmore", "", "", 0)]
    found = {r.doc_id: r["licenses"] for r in with_licenses(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 licenses")).collect()}
    assert found[5000] == {"MIT": 1.0} and found[5001] == {"MIT": 1.0}
    assert not any(v for k, v in found.items() if k not in (5000, 5001))
    assert with_licenses(no_docs).count() == 0


def test_quality_of_new_texts(spark, odd_docs, no_docs):
    rng = random.Random(9)
    rows = []
    for i in range(400):
        text = invented_words(rng, rng.randint(3, 200)).lower()
        rows.append((i, text if i % 4 else text.upper().replace(" ", "!! ## "), None, None, 0))
    docs = quality.with_statistics(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 score"))
    model = quality.fit(docs.where("doc_id < 300").selectExpr("statistics", "if(doc_id % 4 = 0, 0, 1) label"), "label")
    scored = quality.with_score(docs.where("doc_id >= 300"), model).collect()
    assert sum((r.score >= 0.3) == bool(r.doc_id % 4) for r in scored) >= 97
    odd = quality.with_score(quality.with_statistics(odd_docs), model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    nothing = quality.fit(quality.with_statistics(no_docs).selectExpr("statistics", "1 label"), "label")
    assert all(r.score == 0.5 for r in quality.with_score(quality.with_statistics(odd_docs), nothing).collect())

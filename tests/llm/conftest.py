"""Small document tables with odd rows; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented_words(rng: random.Random, n: int) -> str:
    syllables = ["the", "an", "or", "ing", "é", "ü", "漢", "ti", "on", "A", "REM", "x1"]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows():
    rng = random.Random(7)
    texts = [None, "", " ", "one", "One two", "\n\t", "a  b c▁d 😀\u0000", "x" * 70_000, "= - " * 9000]
    texts += [invented_words(rng, rng.randint(1, 300)) for _ in range(60)]
    texts += [invented_words(rng, 20_000)]
    base = invented_words(rng, 400).split(" ")
    for i in range(12):  # near copies of one text, and exact ones
        texts += [" ".join([*base[:i], "changed", *base[i + 1 :]]), " ".join(base)]
    rows = [(i, t, "en", "s0" if i % 3 else "s1", None if t is None else len(t)) for i, t in enumerate(texts)]
    return [*rows, rows[12], rows[12], (None, "no id", None, None, 5), (None, None, None, None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)

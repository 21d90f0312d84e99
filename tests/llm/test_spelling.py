"""Spelling variants equal comparing all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from tidepool.llm import spelling
from tidepool.llm.spelling import spelling_groups, word_counts


def plain_words(rows: list[tuple]) -> Counter:
    total = Counter()
    for i, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if i is None else i}:{word}".encode())
            if h % 31 == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            if len(word) >= 7:
                total[word] += 1
    return total


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_groups(total: dict[str, int]) -> set[tuple]:
    beside = {w: [v for v in total if near(w, v)] for w in total}
    form = {}
    for w, others in beside.items():
        if others:
            best = min(others, key=lambda v: (-total[v], v))
            form[w] = best if total[best] >= 10 * total[w] else None
    out = set()
    for w, n in total.items():
        root = w
        while form.get(root):
            root = form[root]
        out.add((w, form.get(w), root, n, len(beside[w]), total[form[w]] if form.get(w) else None))
    return out


def test_words_of_texts(spark, odd_docs, odd_rows, no_docs):
    got = {r.word: r.n for r in word_counts(odd_docs.selectExpr("*", "1 word", "2 n")).collect()}
    assert got == plain_words([r[:2] for r in odd_rows])
    assert word_counts(no_docs).count() == 0


@pytest.mark.parametrize("letters", [60, 1 << 20])
def test_equals_comparing_all_pairs(spark, monkeypatch, letters):
    # The smaller figure deals nearly every half over several parts.
    monkeypatch.setattr(spelling, "PART_LETTERS", letters)
    rng = random.Random(9)
    words = {"".join(rng.choices("abcÀé", k=rng.randint(7, 9))) for _ in range(250)}
    words |= {"aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "abababa", "bababab", "x" * 3000, "x" * 3001, "x" * 1500 + "y" + "x" * 1500}
    for w in list(words)[:120]:
        at = rng.randrange(len(w))
        words |= {w[:at] + rng.choice(["", "z", "b" + w[at]]) + w[at + 1 :]}
    total = {w: rng.choice([2, 3, 30, 300, 3000]) for w in words if len(w) >= 7}
    # A chain of ever more frequent forms.
    total |= {"qqqqqqqqqqqqqqqq"[:i] + "wertzuiop": 10**i for i in range(1, 9)}
    table = spark.createDataFrame([*total.items(), (None, 4)], "word string, n long").selectExpr("*", "1 form")
    columns = ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r[c] for c in columns) for r in spelling_groups(table).collect()} == plain_groups(total)
    assert spelling_groups(table.limit(0)).count() == 0

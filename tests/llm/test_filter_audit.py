"""The audit of filter orders equals applying every order to every row."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from tidepool.llm.filter_audit import audit_orders, failing_ids


def plain_failures(rows: list[tuple]) -> dict[str, set]:
    texts = {i: t or "" for i, t in rows}
    words = {i: re.findall("[^\x20\x09-\x0d]+", t) for i, t in texts.items()}
    return {
        "A": {i for i, w in words.items() if len(w) < 100},
        "B": {i for i, w in words.items() if 100 * len(set(w)) < 80 * len(w)},
        "C": {i for i, t in texts.items() if 100 * len(re.findall("[A-Z]", t)) > 10 * len(t)},
        "D": {i for i, t in texts.items() if re.search("[#$%&*|]", t)},
        "E": {i for i, t in texts.items() if any(j < i and u == t for j, u in texts.items())},
    }


# Texts are made up for the test.
TEXTS = [None, "", "  ", "ONE two", "a | b", "word " * 200, " ".join(map(str, range(150))), " ".join(map(str, range(150))), "É" * 30 + "ABC",
         " ".join(f"w{i}" for i in range(120)) + " 5%", "word " * 200, "ONE two", "x" * 90_000, "\x1f".join("ab" * 60), "A" + "é" * 9, "A" + "é" * 8]


def test_every_order_and_step(spark):
    rows = [(i, t, "en" if i % 3 else None, i % 2 == 0) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, good boolean").selectExpr("*", "1 A", "2 digest", "3 part", "4 passed")
    failing = failing_ids(docs)
    plain = plain_failures([r[:2] for r in rows])
    assert {n: {r.doc_id for r in t.collect()} for n, t in failing.items()} == plain

    want, shares = {}, Counter()
    for part in ("en", None):
        mine = {i for i, _, lang, _ in rows if lang == part}
        for order in permutations("ABCDE"):
            left = set(mine)
            for step, f in enumerate(order, 1):
                gone = left & plain[f]
                others = set().union(*[plain[g] for g in "ABCDE" if g != f])
                redundant = len(plain[f] & mine) - len(gone)
                left -= gone
                shares[part, f] += len(gone)
                want[part, "".join(order), step] = (len(left), len(gone), redundant, len(plain[f] & mine - others), sum(i % 2 == 0 for i in gone))
    got = audit_orders(docs, failing, "lang", {"good_lost": F.col("good")}).collect()
    assert {(r.part, "".join(r.filter_order), r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost) for r in got} == want
    assert len(got) == 2 * 600
    assert all(r.shapley == shares[r.part, r.filter_order[r.step - 1]] for r in got)


def test_odd_tables(spark, odd_docs, no_docs):
    # Repeated ids count as one document for the checks; rows without an id fail nothing.
    failing = failing_ids(odd_docs)
    found = audit_orders(odd_docs, failing, F.lit("all"), {}).where("step = 5").collect()
    assert len({r.kept for r in found}) == 1
    assert found[0].kept >= odd_docs.where("doc_id is null").count()
    assert audit_orders(no_docs, failing_ids(no_docs), "lang", {}).count() == 0

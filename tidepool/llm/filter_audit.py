"""What each of several document filters removes, for every order of applying them.

Every filter is a table of the ids that fail it. Survivors of a set of filters are an
anti join of the documents with those tables, and what a filter fails is a semi join, so
texts are read once and only ids move afterwards. An order of filters passes through
one set of them after another, so each set is joined once and serves all orders.
"""

from __future__ import annotations

import hashlib
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.batches import with_text_columns
from tidepool.llm.storage import stored

CAPITALS, MARKS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"


def _checks(texts: list[str]) -> list[pa.Array]:
    """Whether each text fails the checks A to D, and its digest."""
    rows = []
    for text in texts:
        data = text.encode("utf-8", "surrogatepass")
        words = data.split()  # at ASCII white space
        rows.append((
            len(words) < 100,
            100 * len(set(words)) < 80 * len(words),
            100 * (len(data) - len(data.translate(None, CAPITALS))) > 10 * len(text),
            len(data.translate(None, MARKS)) < len(data),
            hashlib.sha256(data).digest(),
        ))
    return [pa.array(column) for column in zip(*rows, strict=True)]


def failing_ids(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> dict[str, DataFrame]:
    """One stored table of failing ids for each of five checks on whole texts.

    A: under 100 words; B: under 80 % of the words are different; C: over 10 % of the
    characters are A-Z; D: any of ``#$%&*|``; E: a smaller id has the same text. NULL is an
    empty text. Rows that share an id count as one document, which fails A to D if any
    of its rows does, and E if none of its texts is there for the first time.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias(id_col), F.col(f"`{text_col}`").alias("text"))
    checks = with_text_columns(texts, "text", "A boolean, B boolean, C boolean, D boolean, digest binary", lambda: _checks)
    measured = stored(checks.select(id_col, *"ABCD", "digest"))
    # No join by text: a text with very many copies is one row once its smallest id is known.
    firsts = measured.groupBy("digest").agg(F.min(id_col).alias(id_col)).select(id_col)
    failing = {name: measured.where(F.col(name)).select(id_col) for name in "ABCD"}
    failing["E"] = measured.select(id_col).join(firsts, id_col, "left_anti")
    return {name: stored(ids.distinct()) for name, ids in failing.items()}


def audit_orders(docs: DataFrame, failing: dict[str, DataFrame], part: str | Column, losses: dict[str, Column], id_col: str = "doc_id") -> DataFrame:
    """Counts for every part of ``docs``, order of the filters and step of that order.

    ``failing`` holds a table of failing ids (``id_col``) for each filter, up to about six:
    every order is listed. ``losses`` names conditions whose documents are counted where
    they are removed. Returns ``part``, ``filter_order`` (array of filter names), ``step``
    (from 1), ``kept`` after the step, ``removed`` by it, ``redundant`` (fails this filter,
    but was removed before), ``unique_fails`` (fails no other filter), one count for each of
    ``losses``, and ``shapley``: what the filter removes, summed over all orders. Zeros are
    included; an empty table has no parts. Rows without an id fail nothing.
    """
    names = list(failing)
    flags = list(losses)
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), (F.col(part) if isinstance(part, str) else part).alias("part"),
                       *[F.coalesce(c, F.lit(False)).cast("long").alias(f"loss{i}") for i, c in enumerate(losses.values())])
    tables = [failing[n].select(F.col(f"`{id_col}`").alias("id")) for n in names]

    # A set of filters is a number with one bit for each; its survivors start from those of a smaller set.
    survivors = {0: rows}
    for i, ids in enumerate(tables):
        survivors |= {passed | 1 << i: left.join(ids, "id", "left_anti") for passed, left in survivors.items()}
    groups = [left.withColumn("passed", F.lit(passed)) for passed, left in survivors.items()]
    groups += [rows.join(ids, "id", "left_semi").withColumn("passed", F.lit(-1 - i)) for i, ids in enumerate(tables)]
    stacked = groups[0]
    for group in groups[1:]:
        stacked = stacked.unionByName(group)
    sums = [F.count("*").alias("n"), *[F.sum(f"loss{i}").alias(f"loss{i}") for i in range(len(flags))]]
    counts = stacked.groupBy("part", "passed").agg(*sums).groupBy("part").agg(
        F.map_from_entries(F.collect_list(F.struct("passed", F.struct("n", *[f"loss{i}" for i in range(len(flags))])))).alias("counts"))

    orders = F.lit([list(order) for order in permutations(range(len(names)))])
    steps = counts.select("part", "counts", F.explode(orders).alias("order")).select("*", F.posexplode("order").alias("at", "filter"))
    bits = lambda filters: F.aggregate(filters, F.lit(0), lambda total, f: total + F.pow(F.lit(2), f).cast("int"))
    steps = steps.withColumn("before", bits(F.slice("order", 1, F.col("at")))).withColumn("bit", F.pow(F.lit(2), "filter").cast("int"))
    number = lambda key, field="n": F.coalesce(F.try_element_at("counts", key)[field], F.lit(0).cast("long"))
    before, after, every = F.col("before"), F.col("before") + F.col("bit"), F.lit((1 << len(names)) - 1)
    removed = number(before) - number(after)
    found = steps.select(
        "part", "filter", F.transform("order", lambda f: F.get(F.lit(names), f)).alias("filter_order"), (F.col("at") + 1).alias("step"),
        number(after).alias("kept"), removed.alias("removed"),
        (number(-1 - F.col("filter")) - removed).alias("redundant"),
        (number(every - F.col("bit")) - number(every)).alias("unique_fails"),
        *[(number(before, f"loss{i}") - number(after, f"loss{i}")).alias(flag) for i, flag in enumerate(flags)],
    )
    return found.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")

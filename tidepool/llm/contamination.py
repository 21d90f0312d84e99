"""Find benchmark passages in training documents with a positional inverted index.

Every task indexes its own documents: for each benchmark term, the sorted list of
positions where it stands. A passage is looked up from its rarest term: that term's
positions, shifted by its place in the passage, are intersected with the shifted
lists of the next rarest terms until all have been met. What is left are the places
where the passage occurs word for word (or, with ``slack``, where each term stands
that close to its place). Postings never leave the task that made them.

The benchmark is sent to the tasks in blocks of bounded size, one pass for each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.batches import text_slices

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Bytes of benchmark text sent to the tasks at a time.
BLOCK_BYTES = 32 << 20


def words_of(text: str) -> list[bytes]:
    """Words of a text with A-Z in lower case: runs of letters, digits and non-ASCII characters."""
    return WORD.findall(text.encode("utf-8", "surrogatepass").lower())


class Passages:
    """The distinct windows of the benchmark items, as term numbers."""

    def __init__(self, items: list[tuple[object, str]], window: int):
        self.terms: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set] = {}
        for item, text in items:
            numbers = [self.terms.setdefault(w, len(self.terms)) for w in words_of(text or "")]
            for i in range(max(1, len(numbers) - window + 1) if numbers else 0):
                owners.setdefault(tuple(numbers[i : i + window]), set()).add(item)
        self.windows, self.owners = list(owners), list(owners.values())


class PositionIndex:
    """Positions of benchmark terms in a chunk of documents, which lie end to end with gaps between."""

    def __init__(self, texts: list[str], terms: dict[bytes, int], gap: int):
        self.counts = np.zeros(len(texts), np.int64)
        numbers: list[int] = []
        find = terms.get
        for i, text in enumerate(texts):
            words = words_of(text)
            self.counts[i] = len(words)
            numbers += [find(w, -1) for w in words]
            numbers += [-1] * gap
        self.starts = np.cumsum(self.counts + gap) - (self.counts + gap)
        flat = np.array(numbers, np.int32)
        at = np.flatnonzero(flat >= 0)
        at = at[np.argsort(flat[at], kind="stable")]
        self.postings = at
        self.ends = np.cumsum(np.bincount(flat[at], minlength=len(terms)))
        self.size = len(flat)

    def positions(self, term: int) -> np.ndarray:
        return self.postings[self.ends[term - 1] if term else 0 : self.ends[term]]

    def find(self, passage: tuple[int, ...], slack: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Where the passage begins, and the document of each place.

        With slack, each term but the rarest may stand that many words off its place. The
        document is that of the rarest term: a passage may begin before the document does.
        """
        frequency = [self.ends[t] - (self.ends[t - 1] if t else 0) for t in passage]
        order = sorted(range(len(passage)), key=frequency.__getitem__)
        if not frequency[order[0]]:
            return self.postings[:0], self.postings[:0]
        found = self.positions(passage[order[0]]) - order[0]
        for i in order[1:]:
            listed = self.positions(passage[i]) - i
            near = np.searchsorted(listed, found - slack)
            there = near < len(listed)
            there[there] = listed[near[there]] <= found[there] + slack
            found = found[there]
            if not len(found):
                break
        return found, np.searchsorted(self.starts, found + order[0], "right") - 1


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[object, str]]]:
    """The items in blocks of at most about BLOCK_BYTES of text."""
    block, held = [], 0
    for row in benchmark.select(F.col(f"`{item_col}`"), F.col(f"`{text_col}`")).toLocalIterator():
        size = len(row[1] or "")
        if block and held + size > BLOCK_BYTES:
            yield block
            block, held = [], 0
        block.append((row[0], row[1]))
        held += size
    if block:
        yield block


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, slack: int = 0,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` and ``items``: benchmark passages found in each document.

    A passage is any ``window`` consecutive words of an item, or the whole item if it
    has fewer. ``n_hit`` counts the document's words inside any occurrence; ``items``
    lists, sorted as text, the ids of items with an occurrence (NULL ids are left out). With ``slack`` of at least 1,
    proximity matches count too: terms may stand that many words off their place.
    NULL and empty texts have no words. Input columns of these names are replaced.
    """
    spark = docs.sparkSession
    names = ("n_words", "n_hit", "items")
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in (*names, "hits")])
    docs = docs.withColumn("hits", F.lit(None).cast("array<struct<first:long,last:long>>")).withColumn(
        "items", F.lit(None).cast("array<string>")).withColumn("n_words", F.lit(0).cast("long"))
    base = docs.columns
    column = base.index(next(c for c in base if c.lower() == text_col.lower()))
    schema = docs.schema
    arrow_hits = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))

    def search(block: list[tuple[object, str]]):
        sent = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = Passages(sent.value, window)
            for batch in batches:
                for a, b in text_slices(batch.column(column)):
                    part = batch.slice(a, b - a)
                    index = PositionIndex([t or "" for t in part.column(column).to_pylist()], passages.terms, window + slack)
                    hits = [[] if h is None else [(x["first"], x["last"]) for x in h] for h in part.column(-3 + len(base)).to_pylist()]
                    items = [set(i or ()) for i in part.column(len(base) - 2).to_pylist()]
                    for passage, owners in zip(passages.windows, passages.owners, strict=True):
                        for at, doc in zip(*[found.tolist() for found in index.find(passage, slack)], strict=True):
                            first = max(0, at - int(index.starts[doc]) - slack)
                            last = min(int(index.counts[doc]), at - int(index.starts[doc]) + len(passage) + slack)
                            hits[doc].append((first, last))
                            items[doc].update(str(o) for o in owners if o is not None)
                    new = [pa.array([[{"first": f, "last": t} for f, t in merged(h)] for h in hits], arrow_hits),
                           pa.array([sorted(i) for i in items], pa.list_(pa.string())), pa.array(index.counts)]
                    yield pa.RecordBatch.from_arrays([*part.columns[: len(base) - 3], *new], names=base)

        return run

    empty = True
    for block in _blocks(benchmark, item_col, item_text_col):
        docs, empty = docs.mapInArrow(search(block), schema), False
    if empty:
        docs = docs.mapInArrow(search([]), schema)
    n_hit = F.aggregate(F.col("hits"), F.lit(0).cast("long"), lambda n, h: n + h["last"] - h["first"])
    return docs.withColumn("n_hit", n_hit).drop("hits")


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching half-open spans joined, in order."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out

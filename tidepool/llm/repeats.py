"""Remove long byte strings that occur more than once in a corpus.

Every window of ``length`` bytes is filed under the smallest hash of the shorter
strings inside it, so equal windows meet under one key. Neighbouring windows with the
same key form a segment. Keys that occur once are done; the segments of all other keys
are compared exactly: a task sorts the suffixes of its segments, takes their
Burrows-Wheeler transform, and extends suffix intervals backwards breadth-first, which
yields common-prefix lengths in increasing order, up to ``length``. Boundaries not
reached by then lie inside a repeated window. The segments of a key that are too many for
one task are first cut and filed again under longer inner strings, as often as needed:
different windows part, equal ones still meet.

Results depend on a text alone, so all rows are keyed by a digest of their text and
copies of a text or segment are counted, not moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidepool.llm.batches import text_slices
from tidepool.llm.storage import stored

#: Bytes of segments that a task compares at a time. A key's segments stay together; those
#: of a key with more are filed again.
BATCH_BYTES = 3 << 20


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


class Segmenter:
    """Cuts texts into segments of windows that share their smallest inner hash."""

    def __init__(self, length: int, inner: int):
        self.length, self.inner = length, inner
        self.byte = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        self.power = self.back = np.ones(1, np.uint64)

    def _powers(self, size: int) -> None:
        if len(self.power) < size:
            base = 0xF1357AEA2E62A9C5
            step = np.full(size, base, np.uint64)
            step[0] = 1
            self.power = np.multiply.accumulate(step)
            step[1:] = pow(base, -1, 1 << 64)
            self.back = np.multiply.accumulate(step)

    def segments(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """(start, windows, key, maybe) of every segment in texts that lie end to end in ``data``.

        ``maybe`` is False if no window can occur twice within the segment.
        """
        most = self.length - self.inner + 1
        if len(data) < self.length:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool)
        self._powers(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.byte[data] * self.power[: len(data)], out=sums[1:])
        hashes = least = _mix((sums[self.inner :] - sums[: -self.inner]) * self.back[: len(data) - self.inner + 1])
        width = 1
        while 2 * width <= most:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if most > width:
            least = np.minimum(least[: width - most], least[most - width :])
        begins = np.r_[0, ends[:-1]]
        valid = np.zeros(len(least) + 1, np.int32)
        long = ends - begins >= self.length
        np.add.at(valid, begins[long], 1)
        np.add.at(valid, ends[long] - self.length + 1, -1)
        valid = np.cumsum(valid[:-1]) > 0
        first = valid & np.r_[True, (least[1:] != least[:-1]) | ~valid[:-1]]
        first[begins[long]] = True
        start = np.flatnonzero(first)
        stops = np.flatnonzero(valid & np.r_[first[1:] | ~valid[1:], True])
        key = least[start]
        # Nearly all keys are far below this; those that occur once there cannot repeat.
        rare = np.uint64((16 << 64) // (16 + most))
        low = np.sort(hashes[hashes < rare])
        twice = low[1:][low[1:] == low[:-1]]
        return start, stops - start + 1, key, (key >= rare) | np.isin(key, twice)


def sorted_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order and its inverse for texts that each end in a 0, which counts as a different symbol each time."""
    size, first = len(symbols), 7
    left = np.flatnonzero(symbols == 0)
    room = np.repeat(left, np.diff(np.r_[-1, left])) - np.arange(size)
    packed = np.zeros(size, np.int64)
    for k in range(min(first, size)):
        packed[: size - k] |= np.where(room[: size - k] > k, symbols[k:], 0).astype(np.int64) << (9 * (first - 1 - k))
    order = np.argsort(packed)
    keys = packed[order]
    short = np.flatnonzero(room[order] < first)  # they reach a text's end: ties go by position
    order[short] = order[short][np.lexsort((order[short], keys[short]))]
    head = np.r_[True, keys[1:] != keys[:-1]]
    head[short] = True
    head[short[short + 1 < size] + 1] = True
    rank = np.empty(size, np.int32)  # half the memory to visit at random
    rank[order] = np.maximum.accumulate(np.where(head, np.arange(size), 0))
    open_ = np.flatnonzero(~head | ~np.r_[head[1:], True])
    done = first
    while len(open_):
        own = order[open_]
        keys = rank[own].astype(np.int64) << 32 | rank[own + done]
        turn = np.argsort(keys)
        own, keys = own[turn], keys[turn]
        order[open_] = own
        head = np.r_[True, keys[1:] != keys[:-1]]
        rank[own] = open_[np.maximum.accumulate(np.where(head, np.arange(len(own)), 0))]
        open_ = open_[~head | ~np.r_[head[1:], True]]
        done *= 2
    return order, rank


def repeated_starts(texts: list[bytes], weights: np.ndarray, length: int) -> np.ndarray:
    """For the texts end to end, one byte apart: whether a string of ``length`` bytes that occurs again begins there.

    A text of weight 2 or more counts as that many copies.
    """
    data = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    symbols = data.astype(np.int16) + 1
    symbols[np.cumsum(sizes) - 1] = 0
    order, rank = sorted_suffixes(symbols)
    size = len(order)

    # The transform: the symbol before each suffix, and where the suffix one longer stands.
    before = symbols[order - 1]
    before[rank[0]] = 0
    longer = rank[order - 1]
    changes = np.flatnonzero(before[1:] != before[:-1]) + 1
    changed = np.zeros(size + 1, np.int64)  # changes up to and including each place
    changed[changes] = 1
    changed = np.cumsum(changed, dtype=np.int32)
    run_begins, run_ends = np.r_[0, changes].astype(np.int32), np.r_[changes, size].astype(np.int32)

    cut = np.zeros(size + 1, bool)  # common prefix with the suffix before is known, so shorter than length
    lead = symbols[order]
    low = np.flatnonzero(np.r_[True, (lead[1:] != lead[:-1]) | (lead[1:] == 0)])
    high = np.r_[low[1:], size]
    cut[low] = cut[size] = True
    for _ in range(length - 1):
        if not len(low):
            break
        first, last = changed[low], changed[high - 1]
        same = first == last
        new_low, new_high = longer[low[same]], longer[high[same] - 1] + 1
        real = before[low[same]] > 0
        new_low, new_high = new_low[real], new_high[real]
        if not same.all():
            # Several symbols stand before these suffixes: an interval for each, from its first to its last place.
            a, b, first, last = low[~same], high[~same], first[~same], last[~same]
            runs = last - first + 1
            owner = np.repeat(np.arange(len(a)), runs)
            at = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(first, runs)
            begin = np.maximum(a[owner], run_begins[at])
            end = np.minimum(b[owner], run_ends[at])
            kind = owner * 512 + before[begin]
            turn = np.argsort(kind, kind="stable")
            kind, begin, end = kind[turn], begin[turn], end[turn]
            head = np.r_[True, kind[1:] != kind[:-1]]
            tail = np.r_[head[1:], True]
            real = before[begin[head]] > 0
            new_low = np.r_[new_low, longer[begin[head]][real]]
            new_high = np.r_[new_high, longer[end[tail] - 1][real] + 1]
        fresh = ~cut[new_low]
        low, high = new_low[fresh], new_high[fresh]
        cut[low] = True

    heavy = np.repeat(weights, sizes)[order]
    starts = np.flatnonzero(cut[:-1])
    total = np.add.reduceat(heavy, starts)
    out = np.zeros(size, bool)
    out[order] = np.repeat(total >= 2, np.diff(np.r_[starts, size]))
    ends = np.cumsum(sizes)
    return out & (np.repeat(ends, sizes) - np.arange(size) > length)


def _first_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text once per task, so that a text copied everywhere does not travel with every row."""
    seen: set[bytes] = set()
    for batch in batches:
        digests = batch.column(0).to_pylist()
        fresh = []
        for d in digests:
            fresh.append(d not in seen)
            seen.add(d)
        yield batch.filter(pa.array(fresh))


def _compare(length: int):
    """Task function: covered byte ranges of every segment, from segments sorted by key."""

    def ranges(keys: list[int], ids: list[int], weights: list[int], texts: list[bytes]) -> pa.RecordBatch:
        again = repeated_starts(texts, np.array(weights), length)
        edge = np.diff(np.r_[False, again, False].astype(np.int8))
        first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1 + length
        begins = np.cumsum([0, *[len(t) + 1 for t in texts[:-1]]])
        owner = np.searchsorted(begins, first, "right") - 1
        cells = [np.array(keys)[owner], np.array(ids)[owner], first - begins[owner], last - begins[owner]]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in cells], names=["key", "segment", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, ...] = ([], [], [], [])
        size = 0
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if held[0] and row[:2] == (held[0][-1], held[1][-1]):
                    continue  # the same segment from another copy of its text
                if size > BATCH_BYTES and row[0] != held[0][-1]:
                    yield ranges(*held)
                    held, size = ([], [], [], []), 0
                for column, value in zip(held, row, strict=True):
                    column.append(value)
                size += len(row[3])
        if held[0]:
            yield ranges(*held)

    return run


def _file_again(pieces: DataFrame, length: int, inner: int) -> DataFrame:
    """Covered byte ranges of segments, as ``_compare`` finds them, by way of smaller segments.

    Windows of full inner length are alone under their key, so that one step always parts them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(length, inner)
        for batch in batches:
            for a, b in text_slices(batch.column(3)):
                part = batch.slice(a, b - a)
                texts = part.column(3).to_pylist()
                data, ends = b"".join(texts), np.cumsum([len(t) for t in texts])
                start, windows, key, maybe = segmenter.segments(np.frombuffer(data, np.uint8), ends)
                # Neighbouring windows are equal only in a run of one byte: the window stands for all of them.
                equal = windows - 1 if inner == length else np.zeros_like(windows)
                smaller = [data[s : s + n] for s, n in zip(start.tolist(), (windows - equal + length - 1).tolist(), strict=True)]
                ids = np.array([xxhash.xxh3_64_intdigest(t) for t in smaller], np.uint64).view(np.int64)
                first = np.zeros(len(ids), bool)
                first[np.unique(ids, return_index=True)[1]] = True
                owner = np.searchsorted(ends, start, "right")
                outer = part.take(pa.array(owner))
                yield pa.RecordBatch.from_arrays([
                    outer.column(0), outer.column(1), pa.array(start - np.r_[0, ends][owner]), pa.array(equal), pa.array(key.view(np.int64)), pa.array(ids),
                    pa.array(outer.column(2).to_numpy() * (equal + 1)), pa.array(maybe),
                    pa.array([t if f else None for t, f in zip(smaller, first.tolist(), strict=True)], pa.binary()),
                ], names=["outer_key", "outer_segment", "start", "equal", "key", "segment", "weight", "maybe", "piece"])

    filed = stored(pieces.dropDuplicates(["key", "segment"]).mapInArrow(
        cut, "outer_key long, outer_segment long, start long, equal long, key long, segment long, weight long, maybe boolean, piece binary"))
    again = filed.groupBy("key").agg(F.sum("weight").alias("n"), F.bool_or("maybe").alias("maybe")).where("n > 1 or maybe").select("key")
    smaller = stored(filed.join(again, "key", "left_semi").groupBy("key", "segment").agg(F.sum("weight").alias("weight"), F.max("piece").alias("piece")))
    found = _compare_all(smaller, smaller.select("key", F.octet_length("piece").alias("size")), length, inner)
    return filed.drop("piece").join(found, ["key", "segment"]).select(
        F.col("outer_key").alias("key"), F.col("outer_segment").alias("segment"),
        (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("equal") + F.col("last")).alias("last"))


def _compare_all(pieces: DataFrame, sizes: DataFrame, length: int, inner: int) -> DataFrame:
    """Covered byte ranges of all segments: ``key``, ``segment``, ``first`` and ``last``.

    ``pieces`` has ``key``, ``segment``, ``weight`` and ``piece``, filed under strings of
    ``inner`` bytes; ``sizes`` has the ``key`` and ``size`` of every different segment.
    """
    crowded = sizes.groupBy("key").agg(F.sum("size").alias("size")).where(F.col("size") > BATCH_BYTES).select("key")
    again = None
    if inner < length and not crowded.isEmpty():
        pieces = stored(pieces)
        again = _file_again(pieces.join(crowded, "key", "left_semi").select(*pieces.columns), length, min(length, 2 * inner))
        pieces = pieces.join(crowded, "key", "left_anti").select(*pieces.columns)
    found = pieces.repartition("key").sortWithinPartitions("key", "segment").mapInArrow(
        _compare(length), "key long, segment long, first long, last long")
    return found if again is None else found.unionByName(again)


def repeated_ranges(texts: DataFrame, length: int) -> DataFrame:
    """``digest`` and ``spans``: byte ranges of each text that lie in repeated strings of ``length`` bytes.

    ``texts`` has one row per document, copies included: ``digest`` (of the text) and ``text``.
    """

    inner = max(1, length // 4)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(length, inner)
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                parts = [t.encode("utf-8", "surrogatepass") for t in batch.column(1).slice(a, b - a).to_pylist()]
                data, ends = b"".join(parts), np.cumsum([len(p) for p in parts])
                start, windows, key, maybe = segmenter.segments(np.frombuffer(data, np.uint8), ends)
                digest = xxhash.xxh3_64_intdigest
                ids = [digest(data[s : s + w + length - 1]) for s, w in zip(start.tolist(), windows.tolist(), strict=True)]
                doc = np.searchsorted(ends, start, "right")
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, b - a).take(pa.array(doc)), pa.array(key.view(np.int64)),
                    pa.array(start - np.r_[0, ends][doc]), pa.array(windows), pa.array(np.array(ids, np.uint64).view(np.int64)), pa.array(maybe),
                ], names=["digest", "key", "start", "windows", "segment", "maybe"])

    filed = stored(texts.mapInArrow(cut, "digest binary, key long, start long, windows long, segment long, maybe boolean"))
    again = filed.groupBy("key").agg(F.count("*").alias("n"), F.bool_or("maybe").alias("maybe")).where("n > 1 or maybe").select("key")
    shared = stored(filed.join(again, "key", "left_semi").groupBy("digest", "key", "start", "windows", "segment").agg(F.count("*").alias("copies")))

    segments = stored(shared.groupBy("key", "segment", "windows").agg(
        F.sum("copies").alias("weight"), F.min(F.struct("digest", "start")).alias("place")))
    wanted = segments.groupBy(F.col("place.digest").alias("digest")).agg(
        F.collect_list(F.struct("key", "segment", "weight", (F.col("place.start") + 1).alias("at"), (F.col("windows") + length - 1).alias("size"))).alias("parts"))
    sources = texts.mapInArrow(_first_copies, texts.schema)
    pieces = sources.join(wanted, "digest").select(F.col("text").cast("binary").alias("text"), F.explode("parts").alias("p")).select(
        "p.key", "p.segment", "p.weight", F.substring("text", F.col("p.at").cast("int"), F.col("p.size").cast("int")).alias("piece"))
    compared = _compare_all(pieces, segments.select("key", (F.col("windows") + length - 1).alias("size")), length, inner)
    return shared.join(compared, ["key", "segment"]).groupBy("digest").agg(
        F.array_sort(F.collect_set(F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last")))).alias("spans"))


def without_repeats(docs: DataFrame, length: int = 400, text_col: str = "text", as_text: bool = False) -> DataFrame:
    """``docs`` with ``kept`` and ``spans``: each text without its repeated parts.

    A byte goes if a string of ``length`` bytes that covers it also begins anywhere
    else in the corpus, the same text included; all occurrences go. ``kept`` holds the
    remaining bytes (the cut may fall inside a character), ``spans`` the removed
    half-open byte ranges, joined where they touch. NULL counts as an empty text, which
    keeps its nothing. With ``as_text``, ``kept`` is a string without the remains of cut
    characters. Input columns of these names are replaced.
    """
    names = {"kept", "spans", "__digest", "__text"}
    base = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in names],
                       F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("__text"))
    base = base.withColumn("__digest", F.unhex(F.md5("__text")))
    found = repeated_ranges(base.select(F.col("__digest").alias("digest"), F.col("__text").alias("text")), length)
    joined = base.join(stored(found).withColumnRenamed("digest", "__digest"), "__digest", "left").drop("__digest")
    kept = [c for c in joined.columns if c not in ("__text", "spans")]
    joined = joined.select(*kept, F.col("__text").cast("binary").alias("kept"), "spans")
    columns, schema = joined.columns, joined.schema
    if as_text:
        schema = StructType([*schema.fields[:-2], StructField("kept", StringType()), schema["spans"]])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = [], []
            for text, found in zip(batch.column(len(kept)).to_pylist(), batch.column(len(kept) + 1).to_pylist(), strict=True):
                gone: list[tuple[int, int]] = []
                for span in found or ():
                    if gone and span["first"] <= gone[-1][1]:
                        gone[-1] = (gone[-1][0], max(gone[-1][1], span["last"]))
                    else:
                        gone.append((span["first"], span["last"]))
                edges = [0, *[e for span in gone for e in span], len(text)]
                texts.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                spans.append([{"first": a, "last": b} for a, b in gone])
            new = [pa.array([t.decode("utf-8", "ignore") for t in texts], pa.string()) if as_text else pa.array(texts, pa.binary()), pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *new], names=columns)

    return joined.mapInArrow(cut, schema)

"""Near-duplicate documents by SimHash fingerprints and a binary-trie self-join.

Equal fingerprints are joined first, so a text with any number of copies counts once.
Two fingerprints that differ in at most ``k`` of 64 bits agree on at least one of
``k + 1`` blocks of bits; each task holds the fingerprints that share a block as a
binary trie (a sorted array) and walks pairs of its nodes together, bit by bit,
dropping a pair once more than ``k`` bits differ. Linked fingerprints become a star
per task, and the stars become components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.batches import with_text_columns
from tidepool.llm.components import components, spanning_stars

#: Pairs of trie nodes walked at a time.
FRONTIER = 1 << 20


def fingerprints(texts: list[str], words: int = 3, seed: int = 42) -> np.ndarray:
    """The unsigned 64-bit SimHash of each text.

    A-Z in lower case; words are separated by ASCII white space; every run of
    ``words`` words, repeats included, votes with the bits of its XXH64. A text with
    fewer words votes as a whole; one without words has fingerprint zero.
    """
    hashes: list[int] = []
    counts = np.zeros(len(texts), np.int64)
    digest = xxhash.xxh64_intdigest
    for i, text in enumerate(texts):
        found = text.encode("utf-8", "surrogatepass").lower().split()
        if not found:
            continue
        line = b" ".join(found)
        ends = (np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1).tolist()
        starts = [0, *[e + 1 for e in ends[: -words or None]]]
        before = len(hashes)
        hashes += [digest(line[a:b], seed) for a, b in zip(starts, ends[words - 1 :] or ends[-1:], strict=False)]
        counts[i] = len(hashes) - before
    out = np.zeros(len(texts), np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        starts = np.cumsum(counts[full]) - counts[full]
        votes = np.stack([bits[s : s + n].sum(axis=0, dtype=np.int64) for s, n in zip(starts, counts[full], strict=True)])
        packed = np.packbits(2 * votes > counts[full][:, None], axis=1, bitorder="little")
        out[full] = packed.view("<u8").ravel()
    return out


def with_fingerprint(docs: DataFrame, text_col: str = "text", words: int = 3) -> DataFrame:
    """``docs`` with ``fingerprint``, the SimHash as a signed 64-bit number (NULL text: zero)."""
    make = lambda: lambda texts: [pa.array(fingerprints(texts, words).view(np.int64))]
    return with_text_columns(docs, text_col, "fingerprint long", make)


def trie_pairs(codes: np.ndarray, groups: np.ndarray, depth: int, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of codes in the same group that differ in at most ``most`` of their ``depth`` low bits.

    ``codes`` are sorted and distinct within each group; ``groups`` holds the group starts and the end.
    """
    ones = {}
    for bit in range(depth):
        ones[bit] = np.zeros(len(codes) + 1, np.int32)
        np.cumsum((codes >> np.uint64(bit)) & np.uint64(1), out=ones[bit][1:])
    big = np.diff(groups) > 1
    a, b = groups[:-1][big], groups[1:][big]
    stack = [(depth - 1, np.stack([a, b, a, b, np.zeros_like(a)]))]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        if bit < 0:
            yield pairs[0], pairs[2]
            continue
        a0, a1, b0, b1, bad = pairs
        ac, bc = a1 - (ones[bit][a1] - ones[bit][a0]), b1 - (ones[bit][b1] - ones[bit][b0])
        own = a0 == b0
        low, high = np.stack([a0, ac, b0, bc, bad]), np.stack([ac, a1, bc, b1, bad])
        cross, back = np.stack([a0, ac, bc, b1, bad + 1]), np.stack([ac, a1, b0, bc, bad + 1])[:, ~own]
        new = np.concatenate([low, high, cross, back], axis=1)
        alive = (new[0] < new[1]) & (new[2] < new[3]) & (new[4] <= most) & ((new[0] != new[2]) | (new[1] - new[0] > 1))
        if alive.any():
            stack.append((bit - 1, new[:, alive]))


def near_fingerprints(codes: DataFrame, most: int = 3) -> DataFrame:
    """Edges (``a``, ``b``) that connect all distinct ``fingerprint`` values at most ``most`` bits apart.

    A linked group comes as stars, not as all its pairs.
    """
    blocks = most + 1
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    value = F.col("fingerprint")
    turned = [F.when(F.lit(s == 0), value).otherwise(
        F.shiftleft(value, s).bitwiseOR(F.shiftrightunsigned(value, 64 - s if s else 0))) for s in edges[:-1]]
    keyed = codes.select("fingerprint", F.posexplode(F.array(*turned)).alias("block", "code")).withColumn(
        "shared", F.element_at(F.array(*[F.shiftrightunsigned("code", 64 - (b - a)) for a, b in zip(edges[:-1], edges[1:], strict=True)]), F.col("block") + 1))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        block, code = (table.column(c).to_numpy() for c in ("block", "code"))
        code = code.view(np.uint64)
        order = np.lexsort((code, block))
        block, code = block[order], code[order]
        for k in range(blocks):
            own = code[block == k]
            start, end = edges[k], edges[k + 1]
            if len(own) < 2:
                continue
            top = own >> np.uint64(64 - (end - start))
            groups = np.r_[0, np.flatnonzero(top[1:] != top[:-1]) + 1, len(own)]
            label = np.arange(len(own))
            for a, b in trie_pairs(own, groups, 64 - (end - start), most):
                ids = np.arange(len(own))
                label = spanning_stars(np.r_[ids, a], np.r_[label, b], len(own))
            linked = np.flatnonzero(label != np.arange(len(own)))
            back = own if not start else (own >> np.uint64(start)) | (own << np.uint64(64 - start))
            yield pa.RecordBatch.from_arrays([pa.array(back[i].view(np.int64)) for i in (linked, label[linked])], names=["a", "b"])

    return keyed.repartition("block", "shared").select("block", "code").mapInArrow(join, "a long, b long")


def near_duplicates(docs: DataFrame, most: int = 3, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``fingerprint`` and ``component_id`` of every document.

    ``component_id`` is the smallest id reachable over fingerprints at most ``most``
    bits apart. NULL texts count as empty, which all share fingerprint zero. Repeated
    ids keep their rows; an empty table gives no rows. Other columns are ignored.
    """
    from tidepool.llm.storage import stored

    marked = stored(with_fingerprint(docs.select(F.col(f"`{id_col}`").alias(id_col), F.col(f"`{text_col}`").alias("text")),
                                     "text", words).select(id_col, "fingerprint"))
    codes = stored(marked.groupBy("fingerprint").agg(F.min(id_col).alias("first")))
    roots = components(near_fingerprints(codes.select("fingerprint"), most))
    of = codes.join(roots, codes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    named = of.join(of.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")

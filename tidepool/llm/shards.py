"""Deal documents into shards of nearly equal bytes, keeping equal texts together.

Texts are grouped by a hash of their content; hash ranges, in order, are the atomic
groups. A group larger than an equal share gets a shard of its own. The smallest shard
capacity that fits the others into contiguous runs, one for each remaining shard, is
found by binary search with a greedy check, and the ranges are cut within it as evenly
as they can be. All rows are handled by DataFrame expressions; only the sizes of the
hash ranges, at most ``RANGES`` numbers, reach the driver.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.storage import stored

RANGES = 1 << 16
#: Rows of a shard are numbered in this many independent parts.
PARTS = 1 << 11


def greedy_cuts(ends: list[int], capacity: int, most: int) -> list[int] | None:
    """Where each run ends if every run takes all groups that fit; None if over ``most`` runs.

    ``ends`` are the running totals of the group sizes.
    """
    cuts, done = [], 0
    while done < len(ends):
        base = ends[done - 1] if done else 0
        end = bisect_right(ends, base + capacity)
        if end == done or len(cuts) == most:
            return None
        cuts.append(end)
        done = end
    return cuts


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Ends of at most ``shards`` contiguous runs whose largest total is as small as possible.

    Within that limit every run ends nearest to an equal share of what is left.
    """
    ends = list(accumulate(sizes))
    if not ends:
        return []
    low, high = max(max(sizes), -(-ends[-1] // shards)), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(ends, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    # The earliest end of each run that leaves no more than the later runs can hold.
    earliest = [len(ends) - c for c in reversed(greedy_cuts(list(accumulate(reversed(sizes))), low, shards))][1:] + [len(ends)]
    earliest = [0] * (shards - len(earliest)) + earliest
    cuts, done = [], 0
    while done < len(ends):
        base = ends[done - 1] if done else 0
        share = base + (ends[-1] - base) / (shards - len(cuts))
        first, last = max(done + 1, earliest[len(cuts)]), bisect_right(ends, base + low)
        done = min(max(first, bisect_right(ends, share)), last)
        if done < last and ends[done] - share < share - ends[done - 1]:
            done += 1
        cuts.append(done)
    return cuts


def own_shards(sizes: dict[int, int], shards: int) -> list[int]:
    """Groups, largest first, that are larger than an equal share of all that is not larger still."""
    left, large = sum(sizes.values()), []
    for group in sorted(sizes, key=lambda g: (-sizes[g], g))[: shards - 1]:
        if sizes[group] * (shards - len(large)) <= left:
            break
        large.append(group)
        left -= sizes[group]
    return large


def shard_by_bytes(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document.

    ``size`` is the UTF-8 length plus one separator byte; NULL counts as an empty
    text. Equal texts share a shard. ``slot`` numbers a shard's rows from 0 without
    gaps. Shards at the end stay empty when there are fewer distinct texts. Repeated
    ids are separate rows; an empty table gives no rows. Other columns are ignored.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = stored(docs.select(
        F.col(f"`{id_col}`").alias(id_col),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).cast("long").alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 48).cast("int").alias("range"),
    ))
    held = {r["range"]: r["bytes"] for r in rows.groupBy("range").agg(F.sum("size").alias("bytes")).collect()}
    large = own_shards(held, shards)
    order = sorted(held.keys() - set(large))
    cuts = minimax_cuts([held[r] for r in order], shards - len(large))
    firsts = [order[c] for c in cuts if c < len(order)]
    shard = sum(((F.col("range") >= F.lit(r)).cast("int") for r in firsts), F.lit(len(large)))
    for i, r in enumerate(large):
        shard = F.when(F.col("range") == F.lit(r), F.lit(i)).otherwise(shard)

    part = F.pmod(F.xxhash64(id_col, "text_crc32", "size"), F.lit(PARTS)).cast("int")
    dealt = rows.withColumn("shard", shard).withColumn("part", part)
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "part").orderBy(id_col, "text_crc32", "size")
    # At most shards * PARTS rows: small whatever the input.
    return (dealt.withColumn("row", F.row_number().over(within) - 1)
            .join(F.broadcast(starts), ["shard", "part"])
            .select(id_col, "size", "text_crc32", "shard", (F.col("start") + F.col("row")).alias("slot")))

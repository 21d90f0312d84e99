"""Group spelling variants: words of a corpus that are one edit apart.

Words are counted in the tasks that read the texts. Two words one edit apart share their
first or their last half, so words meet by halves; a half with very many words is dealt
over several tasks, each pair of parts together. A task arranges its words as a trie whose
levels are the counts of successive letter groups. One edit adds at most one letter and
takes at most one away, so a depth-first walk over pairs of nodes may spend a surplus of
one and a deficit of one, and drops all others. Words of the leaves it reaches are compared
letter by letter.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.batches import text_slices
from tidepool.llm.storage import stored

#: Distinct words a task counts before it passes them on.
COUNTED = 500_000
#: Letters of the words of one half that a task compares; more are dealt over several.
PART_LETTERS = 1 << 20
#: Letter groups, the levels of the trie: code points equal modulo this number.
GROUPS = 13
#: Pairs of nodes walked, and letters of word pairs compared, at a time.
FRONTIER = 1 << 19


def word_counts(docs: DataFrame, least_letters: int = 7, slip: int = 31, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of ``least_letters`` or more.

    Words are runs of ``A-Z``, ``a-z`` and U+00C0 to U+00FF, with A-Z in lower case. Where
    ``slip`` divides the CRC-32 of ``<id>:<word>``, a word is read with one letter missing,
    the one that the checksum picks: misspellings to find again. 0 turns this off.
    """
    runs = re.compile(f"[a-zÀ-ÿ]{{{least_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        rows = lambda: pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], names=["word", "n"])
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                for key, text in zip(batch.column(0).slice(a, b - a).to_pylist(), batch.column(1).slice(a, b - a).to_pylist(), strict=True):
                    found = Counter(runs.findall((text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")))
                    if slip:
                        start = zlib.crc32(f"{key}:".encode())
                        for word in [w for w in found if zlib.crc32(w.encode(), start) % slip == 0]:
                            at = zlib.crc32(word.encode(), start) % len(word)
                            if len(word) > least_letters:
                                total[word[:at] + word[at + 1 :]] += found[word]
                            del found[word]
                    total.update(found)
                if len(total) > COUNTED:
                    yield rows()
                    total.clear()
        yield rows()

    texts = docs.select(F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit("")).alias("id"), F.col(f"`{text_col}`").alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_leaves(counts: np.ndarray, forest: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Pairs of leaves that differ by a surplus and a deficit of at most one letter each.

    ``counts`` holds a row of letter-group counts for each word and ``forest`` the tree it
    belongs to, both sorted by tree and then by successive counts. Yields (first word, end,
    first word, end) of the leaves; a leaf is also paired with itself.
    """
    size, levels = counts.shape
    heads = np.r_[True, forest[1:] != forest[:-1]]
    nodes = np.flatnonzero(heads)
    tiers = []
    for level in range(levels):
        heads = heads | np.r_[True, counts[1:, level] != counts[:-1, level]]
        below = np.flatnonzero(heads)
        first = np.searchsorted(below, np.r_[nodes, size])
        parent = np.repeat(np.arange(len(nodes)), np.diff(first))
        span = int(counts[:, level].max()) + 3
        value = counts[below, level]
        tiers.append((first, value, parent * span + value + 1, span))
        nodes = below
    ends = np.r_[nodes[1:], size]

    trees = np.arange(len(tiers[0][0]) - 1)
    stack = [(0, np.stack([trees, trees, np.zeros_like(trees), np.zeros_like(trees)]))]
    while stack:
        level, pairs = stack.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(level, pairs[:, half:]), (level, pairs[:, :half])]
            continue
        if level == levels:
            yield nodes[pairs[0]], ends[pairs[0]], nodes[pairs[1]], ends[pairs[1]]
            continue
        first, value, keys, span = tiers[level]
        a, b, surplus, deficit = pairs
        number = first[a + 1] - first[a]
        row = np.repeat(np.arange(len(a)), number)
        child = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number) + first[a][row]
        new = []
        for more in (-1, 0, 1):
            wanted = b[row] * span + value[child] + more + 1
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            over, under = surplus[row] + (more == 1), deficit[row] + (more == -1)
            ok = (keys[at] == wanted) & (over <= 1) & (under <= 1)
            if more == -1:
                ok &= a[row] != b[row]  # the same two nodes come up the other way round
            new.append(np.stack([child[ok], at[ok], over[ok], under[ok]]))
        stack.append((level + 1, np.concatenate(new, axis=1)))


def one_edit_apart(letters: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words a and b, as rows of zero-padded ``letters``, differ by one inserted, deleted or replaced letter."""
    short, long = np.where(sizes[a] <= sizes[b], a, b), np.where(sizes[a] <= sizes[b], b, a)
    differ = letters[short] != letters[long]
    later = letters[short][:, :-1] != letters[long][:, 1:]
    later &= np.arange(later.shape[1]) < sizes[short][:, None]
    first = np.where(differ.any(axis=1), differ.argmax(axis=1), letters.shape[1])
    last = np.where(later.any(axis=1), later.shape[1] - 1 - later[:, ::-1].argmax(axis=1), -1)
    return np.where(sizes[short] == sizes[long], differ.sum(axis=1) == 1, (sizes[long] == sizes[short] + 1) & (last < first))


def near_words(words: list[str], forest: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (positions in ``words``) of different words in the same tree that are one edit apart, each once."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    width = int(sizes.max()) + 1
    letters = np.zeros((len(words), width), np.uint32)
    letters[np.arange(width) < sizes[:, None]] = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
    row = np.repeat(np.arange(len(words)), sizes)
    counts = np.bincount(row * GROUPS + letters[letters > 0] % GROUPS, minlength=len(words) * GROUPS).reshape(-1, GROUPS)
    order = np.lexsort([*counts.T[::-1], forest])
    most = max(1, FRONTIER // width)
    for a0, a1, b0, b1 in near_leaves(counts[order], forest[order]):
        # Every word of the first leaf against those of the second, or against later ones of its own.
        row = np.repeat(np.arange(len(a0)), a1 - a0)
        a = np.arange(len(row)) - np.repeat(np.cumsum(a1 - a0) - (a1 - a0), a1 - a0) + a0[row]
        low, high = np.where(a0[row] == b0[row], a + 1, b0[row]), b1[row]
        while len(a):
            take = np.minimum(high - low, most)
            now = max(1, int(np.searchsorted(np.cumsum(take), most, "right")))
            own = np.repeat(np.arange(now), take[:now])
            b = np.arange(len(own)) - np.repeat(np.cumsum(take[:now]) - take[:now], take[:now]) + low[own]
            near = one_edit_apart(letters, sizes, order[a[own]], order[b])
            yield order[a[own]][near], order[b][near]
            low = np.r_[low[:now] + take[:now], low[now:]]
            left = low < high
            a, low, high = a[left], low[left], high[left]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of every word, from rows sorted by ``shorter``, ``ending``, ``half`` and the parts."""

    def search(rows: list[tuple]) -> pa.RecordBatch:
        keys, parts, words, n = [r[:5] for r in rows], np.array([r[5] for r in rows]), [r[6] for r in rows], np.array([r[7] for r in rows])
        forest = np.cumsum([0, *[x != y for x, y in zip(keys[1:], keys, strict=False)]])
        apart = np.array([k[3] != k[4] for k in keys])
        ending = np.array([k[1] for k in keys])
        shorter = keys[0][0]
        found = []
        for a, b in near_words(words, forest):
            # Parts of one half meet each other here, and their own words elsewhere. Words that
            # share both halves count where their beginnings meet.
            ok = ~apart[a] | (parts[a] != parts[b])
            a, b = a[ok], b[ok]
            start = np.array([words[i][: shorter // 2] == words[j][: shorter // 2] for i, j in zip(a.tolist(), b.tolist(), strict=True)], bool)
            ok = (start != ending[a]) & np.array([shorter == min(len(words[i]), len(words[j])) for i, j in zip(a.tolist(), b.tolist(), strict=True)], bool)
            found += [(a[ok], b[ok]), (b[ok], a[ok])]
        a, b = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in (0, 1))
        rank = np.empty(len(words), np.int64)
        rank[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
        turn = np.lexsort((rank[b], -n[b], a))
        a, b = a[turn], b[turn]
        first = np.flatnonzero(np.r_[True, a[1:] != a[:-1]]) if len(a) else np.zeros(0, np.int64)
        return pa.RecordBatch.from_arrays([
            pa.array([words[i] for i in a[first]], pa.string()), pa.array(np.diff(np.r_[first, len(a)]), pa.int64()),
            pa.array(n[b[first]], pa.int64()), pa.array([words[i] for i in b[first]], pa.string())], names=["word", "n_near", "form_n", "form"])

    held: list[tuple] = []
    size = 0
    for batch in batches:
        for row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if held and (row[0] != held[-1][0] or size > PART_LETTERS and row[:5] != held[-1][:5]):
                yield search(held)
                held, size = [], 0
            held.append(row)
            size += len(row[6])
    if held:
        yield search(held)


def near_word_summary(counts: DataFrame) -> DataFrame:
    """``word``, ``n_near``, ``form_n`` and ``form``: how many words are near each one, and the most frequent of them.

    ``counts`` has distinct ``word`` values and ``n``. Words without a near word are left out.
    """
    # The shorter word of a pair has as many letters as this one, or one fewer; half of that is shared.
    keyed = counts.withColumn("size", F.char_length("word")).select(
        "word", "n", "size", F.explode(F.array("size", F.col("size") - 1)).alias("shorter")).select(
        "word", "n", "size", "shorter", F.explode(F.array(F.lit(False), F.lit(True))).alias("ending"))
    length = (F.col("shorter") / 2).cast("int")
    half = F.when(F.col("ending"), F.substring("word", F.col("size") - length + 1, length)).otherwise(F.substring("word", F.lit(1), length))
    keyed = stored(keyed.withColumn("half", F.xxhash64(half)))
    key = ["shorter", "ending", "half"]
    groups = keyed.groupBy(*key).agg(F.sum("size").alias("letters"), F.count_if(F.col("size") == F.col("shorter")).alias("short"), F.count("*").alias("words"))
    # Pairs of which neither word is the shorter one meet under another key.
    groups = groups.where("words > 1 and short > 0").select(*key, F.ceil(F.col("letters") / PART_LETTERS).cast("int").alias("parts"))
    dealt = keyed.join(groups, key).withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        *key, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "word", "n")
    cell = [*key, "low", "high"]
    found = dealt.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(_compare, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.n")).alias("form_n"), F.col("best.word").alias("form"))


def spelling_groups(counts: DataFrame, times: int = 10) -> DataFrame:
    """``counts`` with each word's ``form``, ``root``, ``n_near`` and ``form_n``.

    ``counts`` has distinct ``word`` values and their number ``n``. Two words are near if one
    letter inserted, deleted or replaced turns one into the other; ``n_near`` counts a word's near words. Its ``form`` is the
    most frequent of them (ties: first in code-point order) if that is at least ``times``
    (2 or more) as frequent as the word, else NULL, and ``form_n`` that word's number. ``root`` is reached by
    following forms to the last one. NULL words are left out; no words give no rows.
    """
    counts = counts.where("word is not null").select("word", "n")
    near = counts.join(near_word_summary(counts), "word", "left")
    rare = F.col("form_n") >= times * F.col("n")
    words = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                               F.when(rare, F.col("form")).alias("form"), F.when(rare, F.col("form_n")).alias("form_n")))
    # Forms grow in number at every step, so a chain is short; each turn doubles the steps taken.
    links = stored(words.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if links.where("moved").isEmpty():
            break
        links = links.drop("moved")
    return words.join(links.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

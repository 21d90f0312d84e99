"""Score texts with a small causal self-attention model, beside a word-frequency baseline.

The model predicts the class of each next subword from a window of earlier ones: first a
group of classes, then the class in it. Within its class a subword has a fixed frequency.
Frequent subwords are classes of their own.
Windows overlap, so every subword is scored once and with context. Texts are cut into
subwords once and stored so; counting, learning and scoring read that table. Subwords and the
successors of classes are counted over all training texts. The attention weights are learnt
by stochastic gradient steps: a first course on windows drawn from all training texts gives
every task the same start, then the tasks learn from all windows of all training texts, each
from its share, and their weights are averaged.
The frequencies of words over all training texts are mixed in, word by word.

The baseline needs the frequency of every word of the training texts. The most frequent
words go to all tasks; the others are looked up by a join on the word's hash.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tidepool.llm.batches import text_slices
from tidepool.llm.storage import stored

WINDOW, CONTEXT, WIDTH, GROUPS, MEMBERS, BANDS = 48, 16, 16, 16, 24, 32
CLASSES = GROUPS * MEMBERS
#: The weights that gradient steps learn: of classes and places, of attention, and of the choice of a group and a class in it.
SHAPES = {"e": (CLASSES, WIDTH), "p": (WINDOW + CONTEXT, WIDTH), **dict.fromkeys("qkvo", (WIDTH, WIDTH)), "c": (WIDTH, GROUPS), "m": (GROUPS, WIDTH, MEMBERS)}
SCALE = np.float32(WIDTH**-0.5)
#: Which places of a window each of its new ids may look at.
EARLIER = np.tri(WINDOW, WINDOW + CONTEXT, CONTEXT, dtype=np.float32)
ONES = np.ones(WINDOW + CONTEXT, np.float32)
#: Rows of one group of classes that are multiplied at a time.
BLOCK = 32
#: Steps of the first course of training, and the windows of each step.
STEPS, BATCH = 1000, 64
#: Size of the steps that tasks take from there, over all windows.
RATE = 0.002
#: Words whose frequency goes to every task.
COMMON_WORDS = 1 << 17
#: Weight of the words' frequencies beside the attention model.
COMMON_SHARE = 0.3
#: Words, and subwords of words, that a task remembers.
MOST_WORDS, MOST_SUBWORDS = 1_000_000, 8_000_000


def words_of(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().split()


def _turned(a: np.ndarray) -> np.ndarray:
    """Each matrix transposed, laid out anew: products with it are then faster."""
    return np.ascontiguousarray(a.swapaxes(-1, -2))


def _attention(x: np.ndarray, w: dict[str, np.ndarray], room: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hidden states of the last rows of each window, and what the gradient needs. The attention weights go to ``room``."""
    rows = x[:, CONTEXT:]
    q, k, v = rows @ (w["q"] * SCALE), x @ w["k"], x @ w["v"]
    weight = np.matmul(q, _turned(k), out=room[: len(x)])
    np.exp(weight, out=weight)
    weight *= EARLIER
    scale = 1 / (weight @ ONES)[:, :, None]
    mixed = weight @ v
    mixed *= scale
    return rows + mixed @ w["o"], q, k, v, weight, scale, mixed


def _softmax(hidden: np.ndarray, columns: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unscaled chances of the columns, and their sum in each row."""
    chance = hidden @ columns
    chance += start.reshape(chance.shape)
    np.exp(chance, out=chance)
    return chance, (chance @ ONES[: chance.shape[-1]]).ravel()


@dataclass
class _Choices:
    """The softmaxes that lead to each row's class: of the group, and of the class in it.

    For the second, rows stand in blocks of one group each; ``place`` tells where.
    ``picked`` and ``picked_member`` are the flat places of what each row chose.
    """

    group: np.ndarray
    group_sum: np.ndarray
    picked: np.ndarray
    member: np.ndarray
    member_sum: np.ndarray
    picked_member: np.ndarray
    place: np.ndarray
    blocks: np.ndarray
    hidden: np.ndarray


def _choices(hidden: np.ndarray, before: np.ndarray, own: np.ndarray, w: dict[str, np.ndarray]) -> _Choices:
    own_group = own // MEMBERS
    sizes = np.bincount(own_group, minlength=GROUPS)
    number = -(-sizes // BLOCK)
    order = np.argsort(own_group.astype(np.uint8), kind="stable")
    place = np.empty(len(own), np.int64)
    place[order] = np.arange(len(own)) + np.repeat((np.cumsum(number) - number) * BLOCK - np.cumsum(sizes) + sizes, sizes)
    blocks = np.repeat(np.arange(GROUPS), number)
    # Places that are left over hold the first row again; nothing reads them.
    source, start = np.zeros((2, len(blocks) * BLOCK), np.int64)
    source[place], start[place] = np.arange(len(own)), own_group * CLASSES + before
    in_blocks = hidden.take(source, axis=0).reshape(-1, BLOCK, WIDTH)
    return _Choices(
        *_softmax(hidden, w["c"], w["t"].take(before, axis=0)), np.arange(0, len(own) * GROUPS, GROUPS) + own_group,
        *_softmax(in_blocks, w["m"][blocks], w["u"].take(start, axis=0)), place * MEMBERS + own % MEMBERS, place, blocks, in_blocks)


@dataclass
class AttentionModel:
    """Weights, the class of each subword id, and its log10 frequency within the class."""

    weights: dict[str, np.ndarray]
    class_of: np.ndarray
    within: np.ndarray

    @staticmethod
    def windows(ids: np.ndarray, begin: int) -> np.ndarray:
        """Rows of CONTEXT + 1 earlier ids and WINDOW new ones, with begin ids before and after the text.

        All but the last id of a row are inputs, all but the first CONTEXT + 1 are to be predicted.
        """
        rows = -(-len(ids) // WINDOW)
        padded = np.full(CONTEXT + 1 + rows * WINDOW, begin, np.int64)
        padded[CONTEXT + 1 : CONTEXT + 1 + len(ids)] = ids
        return np.lib.stride_tricks.sliding_window_view(padded, CONTEXT + 1 + WINDOW)[::WINDOW]

    def score(self, texts: list[np.ndarray], begin: int) -> np.ndarray:
        """log10 probability of every id of the sequences, end to end."""
        w = self.weights
        inputs = self.class_of[np.concatenate([self.windows(t, begin)[:, :-1] for t in texts])]
        rest = np.full(WINDOW, -1)
        targets = np.concatenate([part for t in texts for part in (t, rest[: -len(t) % WINDOW])])
        out, room = np.zeros(len(targets)), np.empty((128, *EARLIER.shape), np.float32)
        for start in range(0, len(inputs), 128):
            seen, part = inputs[start : start + 128], slice(start * WINDOW, (start + 128) * WINDOW)
            hidden = _attention(w["e"].take(seen, axis=0) + w["p"], w, room)[0].reshape(-1, WIDTH)
            found = _choices(hidden, seen[:, CONTEXT:].ravel(), self.class_of[targets[part]], w)
            chosen = (found.group.take(found.picked) / found.group_sum).astype(float)
            out[part] = np.log10(chosen * (found.member.take(found.picked_member) / found.member_sum.take(found.place)))
        out += self.within[targets]
        return out[targets >= 0]


def _outer(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sum of the outer products of all rows, whose number is a multiple of 8."""
    return (a.reshape(8, -1, a.shape[-1]).swapaxes(1, 2) @ b.reshape(8, -1, b.shape[-1])).sum(axis=0)


def _gradients(w: dict[str, np.ndarray], seen: np.ndarray, wanted: np.ndarray, room: np.ndarray) -> dict[str, np.ndarray]:
    """How the mean loss of predicting the classes ``wanted`` (-1: none) after those in ``seen`` changes with each weight."""
    x = w["e"].take(seen, axis=0) + w["p"]
    hidden, q, k, v, weight, scale, mixed = _attention(x, w, room[0])
    known = wanted >= 0
    share = known * np.float32(1 / max(1, np.count_nonzero(known)))
    found = _choices(hidden.reshape(-1, WIDTH), seen[:, CONTEXT:].ravel(), np.maximum(wanted, 0), w)
    group, member = found.group, found.member
    group *= (share / found.group_sum)[:, None]
    group.reshape(-1)[found.picked] -= share
    in_blocks = np.zeros(len(found.member_sum), np.float32)
    in_blocks[found.place] = share
    member *= (in_blocks / found.member_sum).reshape(-1, BLOCK, 1)
    member.reshape(-1)[found.picked_member] -= share
    of_blocks = (found.hidden.swapaxes(1, 2) @ member).reshape(len(found.blocks), -1)
    dm = (np.arange(GROUPS)[:, None] == found.blocks).astype(np.float32) @ of_blocks

    dh = group @ _turned(w["c"])
    dh += (member @ _turned(w["m"])[found.blocks]).reshape(-1, WIDTH).take(found.place, axis=0)
    dh = dh.reshape(hidden.shape)
    grads = {"c": _outer(hidden, group), "m": dm, "o": _outer(mixed, dh)}
    dmixed = dh @ _turned(w["o"])
    dmixed *= scale
    # The mean of the weights' gradients, weighted by them, is that of the mixed values.
    dscore = np.matmul(dmixed, _turned(v), out=room[1, : len(x)])
    mixed *= dmixed
    dscore -= (mixed @ ONES[:WIDTH])[:, :, None]
    dscore *= weight
    dq, dk, dv = dscore @ k, dscore.swapaxes(1, 2) @ q, weight.swapaxes(1, 2) @ dmixed
    dq *= SCALE
    dx = dk @ _turned(w["k"])
    dx += dv @ _turned(w["v"])
    dh += dq @ _turned(w["q"])
    dx[:, CONTEXT:] += dh
    order = np.argsort(seen.ravel().astype(np.uint16), kind="stable")
    own = seen.ravel()[order]
    heads = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
    de = np.zeros((CLASSES, WIDTH), np.float32)
    de[own[heads]] = np.add.reduceat(dx.reshape(-1, WIDTH).take(order, axis=0), heads, axis=0)
    return grads | {"e": de, "p": dx.sum(axis=0), "q": _outer(x[:, CONTEXT:], dq), "k": _outer(x, dk), "v": _outer(x, dv)}


def _named(learnt: np.ndarray) -> dict[str, np.ndarray]:
    """The learnt weights by name, as views of one row of numbers."""
    parts = np.split(learnt, np.cumsum([math.prod(s) for s in SHAPES.values()])[:-1])
    return {name: part.reshape(shape) for (name, shape), part in zip(SHAPES.items(), parts, strict=True)}


class _Descent:
    """Gradient steps on a copy of ``weights``, each scaled by the course of the earlier ones (Adam)."""

    def __init__(self, weights: dict[str, np.ndarray]) -> None:
        self.learnt = np.concatenate([weights[name].ravel() for name in SHAPES])
        self.weights, self.steps = weights | _named(self.learnt), 0
        self.mean, self.square = np.zeros((2, len(self.learnt)), np.float32)
        self.room = np.empty((2, BATCH, *EARLIER.shape), np.float32)

    def step(self, seen: np.ndarray, wanted: np.ndarray, rate: float) -> None:
        """Learn from up to BATCH windows."""
        self.steps += 1
        grads = _gradients(self.weights, seen, wanted, self.room)
        g = np.concatenate([grads[name].ravel() for name in SHAPES])
        self.mean += 0.1 * (g - self.mean)
        self.square += 0.01 * (g * g - self.square)
        self.learnt -= rate / (1 - 0.9**self.steps) * self.mean / (np.sqrt(self.square / (1 - 0.99**self.steps)) + 1e-8)


def classes(counts: np.ndarray) -> np.ndarray:
    """The class of each id: frequent ids have their own, the others share bands of like frequency."""
    order = np.argsort(-counts, kind="stable")
    alone = CLASSES - BANDS
    class_of = np.zeros(len(counts), np.int64)
    class_of[order[:alone]] = np.arange(min(alone, len(counts)))
    rest = np.cumsum(counts[order[alone:]] + 1.0)
    class_of[order[alone:]] = alone + np.minimum(BANDS - 1, (BANDS * rest / rest[-1]).astype(int)) if len(rest) else 0
    return class_of


def train(windows: np.ndarray, counts: np.ndarray, begin: int, follows: np.ndarray | None = None, seed: int = 0) -> AttentionModel:
    """A model of the id sequences that ``windows`` were cut from; without any it is uniform over ids.

    ``counts`` tells how often each id occurs, and ``follows`` each pair of successive classes
    (by default in the windows); they may cover more texts than the windows do.
    """
    class_of, counts = classes(counts), counts + 1.0
    within = np.log10(counts / np.bincount(class_of, counts, CLASSES)[class_of])
    targets = np.where(windows[:, CONTEXT + 1 :] == begin, -1, windows[:, CONTEXT + 1 :])
    if follows is None:
        before = windows[:, CONTEXT:-1][targets >= 0]
        follows = np.bincount(class_of[before] * CLASSES + class_of[targets[targets >= 0]], minlength=CLASSES**2)
    # Attention learns what the class before does not tell: its successors' frequencies are counted.
    mass = np.bincount(class_of, counts, CLASSES) + 1e-3
    mass /= mass.sum()
    follows = follows.reshape(CLASSES, CLASSES)
    follows = ((follows + 20 * mass) / (follows.sum(axis=1, keepdims=True) + 20)).reshape(CLASSES, GROUPS, MEMBERS)
    by_group = follows.sum(axis=2)
    within_group = np.log(follows / by_group[:, :, None]).astype(np.float32).transpose(1, 0, 2)

    rng = np.random.default_rng(seed)
    normal = lambda *shape: rng.normal(0, WIDTH**-0.5, shape).astype(np.float32)
    w = {"e": normal(*SHAPES["e"]), "p": 0.1 * normal(*SHAPES["p"]), "q": normal(WIDTH, WIDTH), "k": normal(WIDTH, WIDTH), "v": normal(WIDTH, WIDTH),
         "o": 0.1 * normal(WIDTH, WIDTH), "c": 0.01 * normal(*SHAPES["c"]), "m": 0.01 * normal(*SHAPES["m"]),
         "t": np.log(by_group).astype(np.float32), "u": np.ascontiguousarray(within_group).reshape(-1, MEMBERS)}
    if not len(windows):
        return AttentionModel(w, class_of, within)
    inputs = class_of[windows[:, :-1]]
    descent = _Descent(w)
    for step in range(1, STEPS + 1):
        pick = rng.integers(0, len(inputs), BATCH)
        wanted = np.where(targets[pick] < 0, -1, class_of[targets[pick]]).ravel()
        descent.step(inputs[pick], wanted, 0.01 * min(1.0, 2 * (1 - step / (STEPS + 1))))
    return AttentionModel(descent.weights, class_of, within)


def mixed_scores(by_id: np.ndarray, sizes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """log10 probability of each word, from those of its subwords (``sizes`` tells how many) and its share among all words (0 if not known here)."""
    own = np.add.reduceat(by_id, np.cumsum(sizes) - sizes) + np.log10(1 - COMMON_SHARE)
    with np.errstate(divide="ignore"):
        return np.logaddexp(own * np.log(10), np.log(COMMON_SHARE * common)) / np.log(10)


class Codes(dict):
    """A number for each word, in order of first sight; ``new`` gathers the words not seen before."""

    def __init__(self) -> None:
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        self.new.append(word)
        return code


class Words:
    """The 64-bit hash and the subwords of each word of the texts, remembered per task.

    The empty word stands for a text's end.
    """

    def __init__(self, library: sentencepiece.SentencePieceProcessor) -> None:
        self.library = library
        self.codes = Codes()
        self.hashes, self.ids, self.ends = array("q"), array("i"), array("q", [0])

    def codes_of(self, words: list[bytes]) -> np.ndarray:
        """A number for each word, under which its hash and subwords are now held."""
        codes = np.fromiter(map(self.codes.__getitem__, words), np.int64, len(words))
        new, self.codes.new = self.codes.new, []
        self.hashes.frombytes(np.array([xxhash.xxh3_64_intdigest(w) for w in new], np.uint64).tobytes())
        for word, pieces in zip(new, self.library.encode([w.decode("utf-8", "replace") for w in new], num_threads=1), strict=True):
            self.ids.extend(pieces or [self.library.unk_id() if word else self.library.eos_id()])
            self.ends.append(len(self.ids))
        return codes

    def subwords(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All subwords of the words in a row, and the number of each word's subwords."""
        ends = np.frombuffer(self.ends, np.int64)
        begins, sizes = ends[codes], ends[codes + 1] - ends[codes]
        return np.frombuffer(self.ids, np.int32)[np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)], sizes

    def of(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash of each word, all subwords in a row, and the number of each word's subwords."""
        codes = self.codes_of(words)
        found = np.frombuffer(self.hashes, np.int64)[codes], *self.subwords(codes)
        if self.full():
            self.__init__(self.library)
        return found

    def full(self) -> bool:
        return len(self.codes) > MOST_WORDS or len(self.ids) > MOST_SUBWORDS


def _binaries(numbers: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Runs of the numbers, of the given sizes, as binary values."""
    offsets = np.r_[0, np.cumsum(sizes)].astype(np.int32) * np.int32(numbers.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(numbers))])


def _numbers(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def with_subwords(texts: DataFrame, tokenizer: bytes) -> DataFrame:
    """``texts`` with its last column, a text, as ``__words`` and ``__subwords``; a table that has these is returned as it is.

    They hold the 64-bit hash of each word, and the ids of all subwords, inverted (``~id``) where a
    word begins. The text's end is the last word. Texts are cut only here; all else reads these columns.
    """
    *kept, text = texts.columns
    if text == "__subwords":
        return texts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Words(sentencepiece.SentencePieceProcessor(model_proto=tokenizer))
        for batch in batches:
            for a, b in text_slices(batch.column(len(kept)), 2 << 20):
                split = [[*words_of(t or ""), b""] for t in batch.column(len(kept)).slice(a, b - a).to_pylist()]
                sizes = np.array([len(t) for t in split])
                hashes, ids, pieces = known.of([w for t in split for w in t])
                begins = np.cumsum(pieces) - pieces
                ids[begins] = ~ids[begins]
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(i).slice(a, b - a) for i in range(len(kept))], _binaries(hashes, sizes),
                     _binaries(ids, np.add.reduceat(pieces, np.cumsum(sizes) - sizes))], names=[*kept, "__words", "__subwords"])

    schema = StructType([*[texts.schema[c] for c in kept], StructField("__words", BinaryType()), StructField("__subwords", BinaryType())])
    return texts.mapInArrow(run, schema)


def _ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The subword ids of the texts end to end, where words begin, and where each text ends."""
    held = _numbers(column, np.int32)
    begins = held < 0
    return np.where(begins, ~held, held), begins, np.cumsum(pa.compute.binary_length(column).to_numpy()) // held.itemsize


def count_words(texts: DataFrame, tokenizer: bytes) -> DataFrame:
    """``kind``, ``key`` and ``count`` over a table of texts: of words by hash ('word') and of subword ids ('subword').

    The end of a text counts as a subword, but not as a word.
    """
    size = sentencepiece.SentencePieceProcessor(model_proto=tokenizer).get_piece_size()

    def rows(kind: str, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([kind] * len(keys), pa.string()), pa.array(keys, pa.int64()), pa.array(counts, pa.int64())], names=["kind", "key", "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, counts = [np.zeros(0, np.int64)], np.zeros(size, np.int64)
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                part = batch.slice(a, b - a)
                ends = np.cumsum(pa.compute.binary_length(part.column(0)).to_numpy()) // 8 - 1
                held.append(np.delete(_numbers(part.column(0), np.int64), ends))
                counts += np.bincount(_ids(part.column(1))[0], minlength=size)
                if sum(map(len, held)) > 4 * MOST_WORDS:
                    yield rows("word", *np.unique(np.concatenate(held), return_counts=True))
                    held.clear()
        if held:
            yield rows("word", *np.unique(np.concatenate(held), return_counts=True))
        yield rows("subword", np.flatnonzero(counts), counts[counts > 0])

    cut = with_subwords(texts, tokenizer).select("__words", "__subwords")
    return cut.mapInArrow(run, "kind string, key long, count long").groupBy("kind", "key").agg(F.sum("count").alias("count"))


def _windows(column: pa.Array, begin: int, share: Callable[[int], np.ndarray] | None = None) -> np.ndarray:
    """The windows of texts given as subwords; with ``share`` those that it marks among as many as it is told."""
    ids, _, ends = _ids(column)
    rows = [AttentionModel.windows(t, begin) for t in np.split(ids, ends[:-1])]
    if share:
        rows = [r[mark] for r in rows if (mark := share(len(r))).any()]
    return np.concatenate([np.zeros((0, CONTEXT + 1 + WINDOW), np.int32), *rows], dtype=np.int32)


def count_classes(texts: DataFrame, tokenizer: bytes, class_of: np.ndarray, share: float) -> DataFrame:
    """Pairs of successive classes with their ``count``, and ``window`` rows drawn from all texts.

    Each window of each text is drawn with probability ``share``.
    """
    begin = sentencepiece.SentencePieceProcessor(model_proto=tokenizer).bos_id()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng, pairs = np.random.default_rng(TaskContext.get().partitionId()), np.zeros(CLASSES**2, np.int64)
        for batch in batches:
            for a, b in text_slices(batch.column(0)):
                part = batch.column(0).slice(a, b - a)
                ids, _, ends = _ids(part)
                own = class_of[ids]
                before = np.r_[class_of[begin], own[:-1]]
                before[ends[:-1]] = class_of[begin]
                pairs += np.bincount(before * CLASSES + own, minlength=CLASSES**2)
                rows = _windows(part, begin, lambda n: rng.random(n) < share)
                none = pa.nulls(len(rows), pa.int64())
                yield pa.RecordBatch.from_arrays([none, none, _binaries(rows, np.full(len(rows), rows.shape[1]))], names=["pair", "count", "window"])
        some = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(pairs[some]), pa.nulls(len(some), pa.binary())], names=["pair", "count", "window"])

    return with_subwords(texts, tokenizer).select("__subwords").mapInArrow(run, "pair long, count long, window binary")


def _as_array(table: pa.Table, size: int) -> np.ndarray:
    out = np.zeros(size)
    out[table.column(0).to_numpy()] = table.column(1).to_numpy()
    return out


def _window_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return _numbers(column, np.int32).reshape(-1, CONTEXT + 1 + WINDOW)


def learn_from_all(windows: DataFrame, model: AttentionModel, begin: int, cut: Callable[[pa.Array], np.ndarray] = _window_rows) -> AttentionModel:
    """``model`` after gradient steps on every window of a one-column table, whose values ``cut`` turns into windows.

    Each task starts from the weights of ``model`` and takes its windows in turn. The result
    is the mean of the weights after all steps of all tasks, each step counted by its windows.
    """
    shared = windows.sparkSession.sparkContext.broadcast((model.weights, model.class_of))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, class_of = shared.value
        descent, seen = _Descent(weights), 0
        sums = np.zeros(len(descent.learnt))
        for batch in batches:
            for a, b in text_slices(batch.column(0)):
                rows = cut(batch.column(0).slice(a, b - a))
                for start in range(0, len(rows), BATCH):
                    part = rows[start : start + BATCH]
                    targets = part[:, CONTEXT + 1 :]
                    descent.step(class_of[part[:, :-1]], np.where(targets == begin, -1, class_of[targets]).ravel(), RATE)
                    sums += len(part) * descent.learnt
                    seen += len(part)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums) + 1)), pa.array(np.r_[seen, sums])], names=["at", "total"])

    # Weights are added up by Spark, so that the driver gets them once, not from every task.
    found = windows.mapInArrow(run, "at long, total double").groupBy("at").agg(F.sum("total")).toArrow()
    if not found.num_rows:
        return model
    total = _as_array(found, found.num_rows)
    return AttentionModel(model.weights | _named((total[1:] / total[0]).astype(np.float32)), model.class_of, model.within)


def learn(texts: DataFrame, tokenizer: bytes, subwords: np.ndarray) -> AttentionModel:
    """The attention model of a table of texts, as ``with_subwords`` gives it and how often each subword id occurs there."""
    library = sentencepiece.SentencePieceProcessor(model_proto=tokenizer)
    begin = library.bos_id()
    # Every text ends with part of a window. The first course takes about as many as its steps use.
    number = max(1.0, subwords.sum() / WINDOW + subwords[library.eos_id()] / 2)
    found = stored(count_classes(texts, tokenizer, classes(subwords), STEPS * BATCH / number), "zstd")
    follows = _as_array(found.where("pair is not null").groupBy("pair").agg(F.sum("count")).toArrow(), CLASSES**2)
    first = _window_rows(found.where("window is not null").select("window").toArrow()["window"])
    return learn_from_all(texts.select("__subwords"), train(first, subwords, begin, follows), begin, lambda column: _windows(column, begin))


def with_scores(docs: DataFrame, training: DataFrame | Column, tokenizer: bytes, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Tokens are the text's words and one end. ``base_score`` is the log10 probability
    under add-one word frequencies of ``training`` (same text column), ``score`` that
    under the attention model over the words' subwords, mixed with the words' frequencies. NULL and empty texts
    consist of the end alone. Input columns of these names are replaced.

    ``training`` may be a condition on ``docs``: texts are then cut into subwords only once.
    Without ``keep_text`` the result lacks the texts.
    """
    spark = docs.sparkSession
    names = ("n_tokens", "n_known", "train_tokens", "base_score", "score", "__row", "__rare", "__text", "__learnt", "__words", "__subwords")
    kept = [c for c in docs.columns if c.lower() not in names and (keep_text or c.lower() != text_col.lower())]
    text, within = F.col(f"`{text_col}`").alias("__text"), isinstance(training, Column)
    feed = stored(with_subwords(docs.select(*[F.col(f"`{c}`") for c in kept], (training if within else F.lit(False)).alias("__learnt"), text), tokenizer), "zstd")
    learnt = feed.where("__learnt") if within else stored(with_subwords(training.select(text), tokenizer), "zstd")
    everything = stored(count_words(learnt, tokenizer))
    counts = everything.where("kind = 'word'").select(F.col("key").alias("word"), "count")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    ends = learnt.count()
    total, distinct = total + ends, distinct + (ends > 0)
    top = counts.orderBy(F.desc("count"), "word").limit(COMMON_WORDS).toArrow()
    words, known = top["word"].to_numpy(), top["count"].to_numpy()
    order = np.argsort(words)
    library = sentencepiece.SentencePieceProcessor(model_proto=tokenizer)
    begin, size = library.bos_id(), library.get_piece_size()
    model = learn(learnt, tokenizer, _as_array(everything.where("kind = 'subword'").select("key", "count").toArrow(), size))
    shared = spark.sparkContext.broadcast(((model.weights, model.class_of, model.within), words[order], known[order]))

    feed = feed.drop("__learnt")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in feed.select(*kept).schema)
    columns = [*kept, "__row", "n_tokens", "n_known", "base_score", "score", "__rare"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, common, frequency = shared.value
        model = AttentionModel(*parts)
        everything = max(1, total)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for a, b in text_slices(batch.column(len(kept) + 1)):
                part = batch.slice(a, b - a)
                word, sizes = _numbers(part.column(len(kept)), np.int64), pa.compute.binary_length(part.column(len(kept))).to_numpy().astype(np.int64) // 8
                last = np.cumsum(sizes) - 1
                ids, begins, ends_at = _ids(part.column(len(kept) + 1))
                pieces, texts = np.diff(np.r_[np.flatnonzero(begins), len(ids)]), np.split(ids, ends_at[:-1])
                doc = np.repeat(np.arange(len(texts)), sizes)
                at = np.minimum(np.searchsorted(common, word), max(0, len(common) - 1))
                found = common[at] == word if len(common) else np.zeros(len(word), bool)
                found[last] = False
                rare = ~found
                rare[last] = False
                base = np.bincount(doc[found], np.log10(frequency[at[found]] + 1.0), len(texts)) + np.log10(ends + 1.0)
                chance = np.zeros(len(word))
                chance[found] = frequency[at[found]] / everything
                chance[last] = ends / everything
                each = mixed_scores(model.score(texts, begin), pieces, chance)
                sums = [np.arange(len(texts)) + row, sizes, np.bincount(doc[found], minlength=len(texts)) + (ends > 0), base,
                        np.add.reduceat(each, last + 1 - sizes)]
                offsets = np.r_[0, np.cumsum(np.bincount(doc[rare], minlength=len(texts)))]
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(i).slice(a, b - a) for i in range(len(kept))], *map(pa.array, sums),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([pa.array(word[rare]), pa.array(each[rare])], names=["word", "own"]))], names=columns)
                row += len(texts)

    scored = stored(feed.mapInArrow(run, f"{fields}{', ' * bool(kept)}__row long, n_tokens long, n_known long, base_score double, score double, __rare array<struct<word: long, own: double>>"))
    # Only words outside the common ones are joined, and none of them is frequent.
    share = F.log10(F.col("count") * F.lit(COMMON_SHARE / max(1, total)))
    mixed = F.greatest(share, "own") + F.log10(F.lit(1.0) + F.pow(F.lit(10.0), -F.abs(share - F.col("own"))))
    rare = scored.select("__row", F.inline("__rare")).join(counts, "word").groupBy("__row").agg(
        F.count("*").alias("more"), F.sum(F.log10(F.col("count") + 1.0)).alias("gain"), F.sum(mixed - F.col("own")).alias("score_gain"))
    joined = scored.drop("__rare").join(rare, "__row", "left")
    more, gain = F.coalesce("more", F.lit(0)), F.coalesce("gain", F.lit(0.0))
    return joined.select(
        *[F.col(f"`{c}`") for c in kept], "n_tokens", (F.col("n_known") + more).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + gain - F.col("n_tokens") * F.lit(float(np.log10(total + distinct + 1)))).alias("base_score"),
        (F.col("score") + F.coalesce("score_gain", F.lit(0.0))).alias("score"))

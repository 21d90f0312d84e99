"""Encode and decode text with a SentencePiece BPE model, as vectorised merge rounds.

All distinct words of a chunk of texts lie end to end in one flat numpy array of
symbols. Each round finds the best-ranked adjacent pair of every word, merges its
leftmost occurrences in all words at once, and drops words that have no pair left.
The ids are those of the sentencepiece library, which merges one pair at a time.

Models must be plain BPE with byte fallback, without text normalisation.
"""

from __future__ import annotations

import codecs
import itertools
import re
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tidepool.llm.batches import with_text_columns

SPACE = "▁"
NO_PAIR = np.int64(1) << 40
#: Characters without a piece are symbols from here on, until they become bytes.
RAW = 1 << 24
#: Words whose ids a task keeps for its next chunks, before it starts afresh.
MOST_WORDS = 300_000


class PairTable:
    """Integer keys to integer values, looked up for whole arrays at once."""

    def __init__(self, entries: dict[int, int]):
        self.bits = max(8, int(4 * len(entries) + 1).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, -1, np.int64)
        left = np.fromiter(entries, np.int64, len(entries))
        values = np.fromiter(entries.values(), np.int64, len(entries))
        slot = self._slot(left)
        while len(left):
            _, first = np.unique(slot, return_index=True)
            first = first[self.keys[slot[first]] == -1]
            self.keys[slot[first]], self.values[slot[first]] = left[first], values[first]
            rest = np.ones(len(left), bool)
            rest[first] = False
            left, values, slot = left[rest], values[rest], (slot[rest] + 1) & (len(self.keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, -1 where there is none."""
        slot = self._slot(keys)
        there = self.keys[slot]
        out = np.where(there == keys, self.values[slot], -1)
        open_ = np.flatnonzero((there != keys) & (there != -1))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & (len(self.keys) - 1)
            there = self.keys[slot[open_]]
            hit = there == keys[open_]
            out[open_[hit]] = self.values[slot[open_[hit]]]
            open_ = open_[~hit & (there != -1)]
        return out


def _pair(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    return left * (1 << 26) + right


class Codec:
    """The tables of one model, with ``encode`` and ``decode`` over lists of texts."""

    def __init__(self, model: bytes):
        codecs.register_error("each_byte", lambda e: ("�", e.start + 1))
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        if library.normalize("  A ﬁ\t ") != f"{SPACE * 3}A{SPACE}ﬁ\t{SPACE}":
            raise ValueError("only models that leave the text as it is are supported")
        ids = range(library.get_piece_size())
        self.begin, self.end = library.bos_id(), library.eos_id()
        byte = {int(library.id_to_piece(i)[3:5], 16): i for i in ids if library.is_byte(i)}
        if len(byte) != 256:
            raise ValueError("only models with byte fallback are supported")
        self.byte_ids = np.array([byte[b] for b in range(256)], np.int64)
        special = {i for i in ids if library.is_control(i) or library.is_unknown(i) or library.is_byte(i)}
        pieces = {library.id_to_piece(i): i for i in ids if i not in special}
        if any(library.is_unused(i) for i in ids) or any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
            raise ValueError("pieces must be in use and must not reach over a space into the next word")

        self.char_symbol = np.arange(RAW, RAW + 0x110000, dtype=np.int64)
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.char_symbol[ord(piece)] = i
        symbol = lambda s: pieces.get(s, RAW + ord(s) if len(s) == 1 else None)
        order = {s: r for r, s in enumerate(sorted({library.get_score(i) for i in pieces.values()}, reverse=True))}
        self.rank = np.zeros(len(ids), np.int64)
        for i in pieces.values():
            self.rank[i] = order[library.get_score(i)]
        merges, inside = {}, {}
        #: Pieces after which a better-ranked pair can arise: merged one at a time.
        self.alone = np.zeros(len(ids), bool)
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                inside[_pair(int(self.char_symbol[ord(piece[cut - 1])]), int(self.char_symbol[ord(piece[cut])]))] = 1
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    merges[_pair(left, right)] = i
                    for part in (left, right):
                        if part < RAW and self.rank[i] <= self.rank[part]:
                            self.alone[part] = True
        self.merges, self.inside = PairTable(merges), PairTable(inside)

        surface = [b"" if i in special else library.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        surface[library.unk_id()] = library.decode([library.unk_id()]).encode()
        for b, i in byte.items():
            surface[i] = bytes([b])
        self.surface = surface
        self.leads = [i not in special and library.id_to_piece(i).startswith(SPACE) for i in ids]
        self.silent = {i for i in ids if library.is_control(i)}
        self._forget()

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words end to end, and how many each word has."""
        if not words:
            return np.zeros(0, "<u4"), np.zeros(0, np.int64)
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        symbols = self.char_symbol[chars]
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        alive = np.ones(len(symbols), bool)
        # Two characters that no piece holds side by side never merge: the parts on either side are independent.
        part = np.zeros(len(symbols), np.int64)
        part[1:] = np.cumsum((word[1:] != word[:-1]) | (self.inside.get(_pair(symbols[:-1], symbols[1:])) < 0))

        at, own, now = np.arange(len(symbols)), part, symbols.copy()
        merged = np.full(len(now), -1, np.int64)
        merged[:-1] = np.where(own[1:] == own[:-1], self.merges.get(_pair(now[:-1], now[1:])), -1)
        while len(now):
            rank = np.where(merged >= 0, self.rank[merged], NO_PAIR)
            starts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
            sizes = np.diff(np.r_[starts, len(own)])
            best = np.minimum.reduceat(rank, starts)
            busy = np.repeat(best < NO_PAIR, sizes)
            hit = np.flatnonzero(busy & (rank == np.repeat(best, sizes)))
            if not len(hit):
                break
            group = np.r_[True, own[hit][1:] != own[hit][:-1]]
            single = np.logical_or.reduceat(self.alone[merged[hit]], np.flatnonzero(group))[np.cumsum(group) - 1]
            # In a row of overlapping pairs every second one merges, from the left.
            row = np.r_[True, (np.diff(hit) != 1)] | group
            place = np.arange(len(hit))
            odd = (place - np.maximum.accumulate(np.where(row, place, 0))) % 2 == 1
            hit = hit[np.where(single, group, ~odd)]

            now[hit] = merged[hit]
            symbols[at[hit]] = now[hit]
            alive[at[hit + 1]] = False
            busy[hit + 1] = False
            fresh = np.zeros(len(now), bool)
            fresh[hit] = True
            at, own, now, merged, fresh = at[busy], own[busy], now[busy], merged[busy], fresh[busy]
            again = np.flatnonzero(fresh | np.r_[fresh[1:], False])
            again = again[again < len(now) - 1]
            merged[again] = np.where(own[again + 1] == own[again], self.merges.get(_pair(now[again], now[again + 1])), -1)
            if len(merged):
                merged[-1] = -1
        symbols, word = symbols[alive], word[alive]
        raw = np.flatnonzero(symbols >= RAW)
        if len(raw):
            as_bytes = [chr(c).encode("utf-8", "surrogatepass") for c in (symbols[raw] - RAW).tolist()]
            times = np.ones(len(symbols), np.int64)
            times[raw] = [len(b) for b in as_bytes]
            is_raw = np.repeat(symbols >= RAW, times)
            symbols, word = np.repeat(symbols, times), np.repeat(word, times)
            symbols[is_raw] = self.byte_ids[np.frombuffer(b"".join(as_bytes), np.uint8)]
        return symbols.astype("<u4"), np.bincount(word, minlength=len(words))

    def _forget(self) -> None:
        """Start an empty word memory."""
        self.known: defaultdict[str, int] = defaultdict(itertools.count().__next__)
        self.ids, self.sizes = np.zeros(0, "<u4"), np.zeros(0, np.int64)

    def _words(self, text: str) -> list[str]:
        """The parts of a text that begin with its spaces; no piece reaches over their ends."""
        if not text:
            return []
        if "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
            return re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE))
        return (SPACE + text.replace(" ", f" {SPACE}")).split(" ")

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The ids of each text, with the begin and end ids around them."""
        if len(self.known) > MOST_WORDS:
            self._forget()
        codes, counts = [], []
        for text in texts:
            words = self._words(text)
            codes += map(self.known.__getitem__, words)
            counts.append(len(words))
        ids, sizes = self._encode_words(list(itertools.islice(self.known, len(self.sizes), None)))
        self.ids, self.sizes = np.r_[self.ids, ids], np.r_[self.sizes, sizes]
        codes = np.array(codes, np.int64)
        lengths = self.sizes[codes]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        starts = np.cumsum(self.sizes) - self.sizes
        flat = self.ids[np.arange(total) + np.repeat(starts[codes] - (ends - lengths), lengths)]
        cuts = np.r_[0, ends][np.cumsum([0, *counts])]
        begin, end = np.array([self.begin], "<u4"), np.array([self.end], "<u4")
        return [np.concatenate([begin, flat[a:b], end]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that are not UTF-8 become U+FFFD, one each."""
        ids = ids.tolist()
        if not self.silent.isdisjoint(ids[1:-1]):  # bytes on either side of a control id do not join
            runs = [list(run) for silent, run in itertools.groupby(ids, self.silent.__contains__) if not silent]
            texts = [b"".join(map(self.surface.__getitem__, run)).decode("utf-8", "each_byte") for run in runs]
            return "".join(texts)[bool(runs) and self.leads[runs[0][0]] :]
        text = b"".join(map(self.surface.__getitem__, ids))
        first = next((i for i in ids if i not in self.silent), None)
        if first is not None and self.leads[first]:
            text = text[1:]
        return text.decode("utf-8", "each_byte")


def read_model(path: str) -> bytes:
    """The model file's bytes, which travel to the tasks with the job."""
    with open(path, "rb") as f:
        return f.read()


def with_token_ids(docs: DataFrame, model: bytes, text_col: str = "text", decoded_text: bool = False) -> DataFrame:
    """``docs`` with ``token_ids``: packed little-endian unsigned 32-bit ids.

    Begin and end ids are included; NULL and empty texts have only those. With
    ``decoded_text``, that column holds the text the ids decode to. Input columns
    of these names are replaced.
    """

    def make():
        codec = Codec(model)

        def encode(texts: list[str]) -> list[pa.Array]:
            ids = codec.encode(texts)
            out = [pa.array([i.tobytes() for i in ids], pa.binary())]
            return [*out, pa.array([codec.decode(i) for i in ids], pa.string())] if decoded_text else out

        return encode

    return with_text_columns(docs, text_col, "token_ids binary" + ", decoded_text string" * decoded_text, make)


def with_decoded_text(docs: DataFrame, model: bytes, ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with ``decoded_text``, the text of packed token ids (NULL: empty)."""
    from pyspark.sql.functions import arrow_udf

    @arrow_udf("string")
    def decoded(column: pa.Array) -> pa.Array:
        codec = Codec(model)
        return pa.array([codec.decode(np.frombuffer(x or b"", "<u4")) for x in column.to_pylist()], pa.string())

    return docs.withColumn("decoded_text", decoded(docs[ids_col]))

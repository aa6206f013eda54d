"""SentencePiece encoding and decoding with numpy, for BPE models.

The text's spaces become "▁" and it is cut where no piece can cross: before
each run of spaces and around line ends.  Distinct words of equal length
advance together, one character a step.  At each position the pieces that end
there are found by probing the sorted hashes of all pieces with the word's
substring hashes, longest first.  Of these exactly one continues the encoding
of the part before it, the one that merging would not have joined otherwise;
it is stored as the backpointer.  So the ids are those of the merge rule,
found in one pass and without a queue of merges.

Characters without a piece are written as their UTF-8 bytes, so decoding
gives back the text.  Only "▁" itself comes back as a space.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from careerscope.llm.arrow import ragged, slices
from careerscope.llm.word_ids import WordIds
from careerscope.llm.worker_models import one_at_a_time

SPACE = "▁"
WORDS = "\n|▁+[^▁\n]*|[^▁\n]+"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
TAIL = 3
TAIL_BITS = 18
PAIR_BITS = 20


def _slot(keys: np.ndarray, bits: int) -> np.ndarray:
    """The place of each key in a table of 2**bits."""
    return (keys * _BASE >> np.uint64(64 - bits)).view(np.int64)


class SortedKeys:
    """Finds keys in a sorted table; their first bits say where to probe."""

    def __init__(self, keys: np.ndarray):
        mixed = keys.astype(np.uint64) * _BASE
        self.order = np.argsort(mixed)
        self.keys = np.append(mixed[self.order], np.uint64(0))
        bits = len(keys).bit_length()
        self.shift = np.uint64(64 - bits)
        first = np.searchsorted(mixed[self.order] >> self.shift, np.arange((1 << bits) + 1))
        self.first, self.most = first.astype(np.int32), int(np.diff(first).max())

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The position of each wanted key in the given ones, -1 where missing."""
        wanted = wanted.astype(np.uint64) * _BASE
        slot = (wanted >> self.shift).view(np.int64)
        at, end = self.first[slot], self.first[slot + 1]
        out = np.full(len(wanted), -1)
        open_ = np.flatnonzero(at < end)
        for step in range(self.most):
            place = at[open_] + step
            hit = self.keys[place] == wanted[open_]
            out[open_[hit]] = self.order[place[hit]]
            open_ = open_[~hit & (place + 1 < end[open_])]
            if not len(open_):
                break
        return out


class Pieces:
    """The pieces of a BPE model in merge order: first single characters, then merged pieces, best score first."""

    def __init__(self, model: bytes):
        sp = SentencePieceProcessor(model_proto=model)
        normal = [i for i in range(sp.get_piece_size())
                  if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        text = {i: sp.id_to_piece(i) for i in normal}
        order = sorted(normal, key=lambda i: (len(text[i]) > 1, -sp.get_score(i), i))
        self.strings = [text[i] for i in order]
        self.ids = np.array(order, np.int64)
        self.singles = sum(len(s) == 1 for s in self.strings)
        self.byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.all_strings = [sp.id_to_piece(i).replace(SPACE, " ").encode() for i in range(sp.get_piece_size())]
        for i in range(sp.get_piece_size()):
            if sp.is_control(i) or sp.is_unknown(i):
                self.all_strings[i] = b""
        for b, i in enumerate(self.byte_ids):
            self.all_strings[i] = bytes([b])
        self.longest = max(map(len, self.strings))
        self.hashes = SortedKeys(np.array([self._hash(s) for s in self.strings], np.uint64))
        self.asked = np.full(1 << PAIR_BITS, -1)
        # Which lengths the pieces have that end in the same TAIL characters: bit n for n characters.
        self.tails = np.zeros(1 << TAIL_BITS, np.uint64)
        long = [s for s in self.strings if len(s) >= TAIL]
        tails = np.array([self._hash(s[-TAIL:]) for s in long], np.uint64)
        np.bitwise_or.at(self.tails, _slot(tails, TAIL_BITS), np.array([1 << min(len(s), 63) for s in long], np.uint64))
        self._learn_merges()

    @staticmethod
    def _hash(s: str) -> int:
        h = 0
        for c in s:
            h = (h * int(_BASE) + (ord(c) + 1) * int(_MIX)) & 0xFFFFFFFFFFFFFFFF
        return h

    def _learn_merges(self) -> None:
        """``left`` and ``right``: the two pieces each one was merged from; ``pairs``: all neighbours that can merge."""
        n, number = len(self.strings), {s: i for i, s in enumerate(self.strings)}
        merged = {(number[s[:k]], number[s[k:]]): i for i, s in enumerate(self.strings) if i >= self.singles
                  for k in range(1, len(s)) if s[:k] in number and s[k:] in number}
        self.pairs = SortedKeys(np.array([a * n + b for a, b in merged], np.int64))
        self.merged = np.fromiter(merged.values(), np.int64)
        self.left, self.right = np.arange(n), np.arange(n)
        splits: dict[int, list[tuple[int, int]]] = {}
        for (a, b), i in merged.items():
            if a < i and b < i:
                splits.setdefault(i, []).append((a, b))
        # A split's parts are older than the piece, so pieces of one length need only those of shorter ones.
        for size in range(2, self.longest + 1):
            rows = np.array([(i, a, b) for i, ab in splits.items() if len(self.strings[i]) == size for a, b in ab])
            if len(rows):
                i, a, b = rows.T
                true = self.stay_apart(a, b, i)
                self.left[i[true]], self.right[i[true]] = a[true], b[true]

    def stay_apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | int | None = None) -> np.ndarray:
        """Whether merging the characters of piece a and then b leaves the border between them, up to merge ``until``.

        Going back in time, the later of the two pieces at the border is split again; the border was
        crossed if its two neighbours could merge before one of them was merged on its own side.
        """
        end = np.full(len(a), len(self.strings)) if until is None else np.broadcast_to(until, a.shape)
        x, y, x_end, y_end = a.copy(), b.copy(), end.copy(), end - (until is not None)
        apart, open_ = np.ones(len(a), bool), np.arange(len(a))
        while len(open_):
            p, q = x[open_], y[open_]
            at = self.pairs.find(p * len(self.strings) + q)
            merge = np.where(at >= 0, self.merged[at], len(self.strings))
            crossed = (merge < x_end[open_]) & (merge <= y_end[open_]) & (at >= 0)
            apart[open_[crossed]] = False
            go = ~crossed & (np.maximum(p, q) >= self.singles)
            open_, p, q = open_[go], p[go], q[go]
            later = p > q
            u, v = open_[later], open_[~later]
            x_end[u], x[u] = p[later], self.right[p[later]]
            y_end[v], y[v] = q[~later], self.left[q[~later]]
        return apart

    def remembered_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """:meth:`stay_apart` for whole pieces, with the answers for recent pairs kept in ``asked``."""
        pair = a * len(self.strings) + b
        slot = _slot(pair.astype(np.uint64), PAIR_BITS)
        known = self.asked[slot]
        new = np.flatnonzero(known >> 1 != pair)
        if len(new):
            known[new] = pair[new] << 1 | self.stay_apart(a[new], b[new])
            self.asked[slot[new]] = known[new]
        return (known & 1).astype(bool)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words, ids per word)."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts, lengths, found, done = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), [], 0
        for size in np.unique(sizes[sizes > 0]):
            rows = np.flatnonzero(sizes == size)
            step = max(1, 150_000 // int(size))
            for at in range(0, len(rows), step):
                some = rows[at:at + step]
                ids, counts = self._encode_equal([words[r] for r in some], int(size))
                starts[some], lengths[some] = done + np.cumsum(counts) - counts, counts
                found.append(ids)
                done += len(ids)
        return np.concatenate([np.zeros(0, np.int32), *found])[ragged(starts, lengths)], lengths

    def _encode_equal(self, words: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
        """:meth:`encode` for words of ``size`` characters each."""
        chars = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(-1, size)
        prefix = np.zeros((size + 1, len(words)), np.uint64)
        for i in range(size):
            prefix[i + 1] = prefix[i] * _BASE + (chars[:, i].astype(np.uint64) + np.uint64(1)) * _MIX
        power = np.ones(self.longest + 1, np.uint64)
        power[1:] = np.cumprod(np.full(self.longest, _BASE))
        last = np.full((size + 1, len(words)), -1)  # the piece that ends here; -1: a character without a piece
        back = np.ones((size + 1, len(words)), np.int32)
        for end in range(1, size + 1):
            open_ = np.ones(len(words), bool)
            if end >= TAIL:
                lengths = self.tails[_slot(prefix[end] - prefix[end - TAIL] * power[TAIL], TAIL_BITS)]
            for length in range(min(end, self.longest), 0, -1):
                start = end - length
                rows = np.flatnonzero(open_ & (lengths >> np.uint64(min(length, 63)) & np.uint64(1)).astype(bool)
                                      if length >= TAIL else open_)
                if not len(rows):
                    continue
                piece = self.hashes.find(prefix[end, rows] - prefix[start, rows] * power[length])
                hit = piece >= 0
                rows, piece = rows[hit], piece[hit]
                if start and len(rows):
                    before = last[start, rows]
                    good = before < 0
                    good[~good] = self.remembered_apart(before[~good], piece[~good])
                    rows, piece = rows[good], piece[good]
                last[end, rows], back[end, rows], open_[rows] = piece, length, False
        return self._follow(chars, last, back)

    def _follow(self, chars: np.ndarray, last: np.ndarray, back: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words, ids per word) along the backpointers from each word's end."""
        used = np.zeros((len(chars), len(last)), bool)
        rows, end = np.arange(len(chars)), np.full(len(chars), len(last) - 1)
        while len(rows):
            used[rows, end] = True
            end = end - back[end, rows]
            rows, end = rows[end > 0], end[end > 0]
        word, at = np.nonzero(used)
        piece = last[at, word]
        ids, sizes = self.ids[piece].astype(np.int32), np.ones(len(piece), np.int64)
        if len(bare := np.flatnonzero(piece < 0)):
            spelt = [self.byte_ids[list(chr(c).encode())] for c in chars[word[bare], at[bare] - 1]]
            sizes[bare] = [len(x) for x in spelt]
            ids = np.repeat(ids, sizes)
            ids[np.repeat(piece < 0, sizes)] = np.concatenate(spelt)
        return ids, np.bincount(word, sizes, len(chars)).astype(np.int64)


@one_at_a_time
def _worker(model: bytes) -> tuple[Pieces, WordIds]:
    """A worker keeps the model's tables and the words it knows from task to task."""
    pieces = Pieces(model)
    return pieces, WordIds(pieces.encode, max_words=200_000)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Each text's words for the encoder; '' and NULL have none."""
    text = pc.replace_substring(pc.fill_null(texts, ""), " ", SPACE)
    text = pc.if_else(pc.equal(text, ""), "", pc.binary_join_element_wise(SPACE, text, ""))
    if pc.any(pc.match_substring(text, "\x00")).as_py():  # rare: NUL cannot mark the cuts where texts hold it
        return pa.array([re.findall(WORDS, t) for t in text.to_pylist()], pa.list_(pa.string()))
    text = pc.replace_substring_regex(text, f"({SPACE}+)", "\x00\\1")
    text = pc.replace_substring(text, "\n", "\x00\n\x00")
    return pc.split_pattern(text, "\x00")


def _encoded(batches: Iterable[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    _, encode = _worker(model)
    for b in slices(batches, "text"):
        ids = encode(split_words(b.column("text")))
        ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
        yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.ListArray.from_arrays(
            pa.array(ends), pa.array(flat.astype(np.int32)))], ["doc_id", "ids"])


def _decoded(batches: Iterable[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    pieces, _ = _worker(model)
    strings = pa.array(pieces.all_strings, pa.binary())
    for b in batches:
        ids = b.column("ids")
        joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, strings.take(ids.values)), b"")
        texts = [t.decode(errors="replace")[1:] for t in joined.to_pylist()]
        yield pa.RecordBatch.from_arrays([b.column("doc_id"), ids, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])


def _read(model_file: str) -> bytes:
    with open(model_file, "rb") as f:
        return f.read()


def encode_pieces(documents: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids): the piece ids of each whole text of ``documents``; none for a NULL or empty text.

    Every row gives a row, also where doc_ids repeat or are NULL.
    """
    kind, model = documents.schema["doc_id"].dataType.simpleString(), _read(model_file)
    return documents.select("doc_id", "text").mapInArrow(partial(_encoded, model=model), f"doc_id {kind}, ids array<int>")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the ``text`` of the ids, without the space that encoding puts first."""
    kind, model = encoded.schema["doc_id"].dataType.simpleString(), _read(model_file)
    return encoded.select("doc_id", "ids").mapInArrow(
        partial(_decoded, model=model), f"doc_id {kind}, ids array<int>, text string")


def round_trip(documents: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_pieces, ids, text): the ids of each text and the text that they decode to.

    One Python worker does both, so a task holds the model once.
    """
    kind, model = documents.schema["doc_id"].dataType.simpleString(), _read(model_file)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decoded(_encoded(batches, model), model)

    found = documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")
    return found.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "text")


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """The SentencePiece model in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document of ``folder``, and the text decoded from them."""
    return round_trip(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file())

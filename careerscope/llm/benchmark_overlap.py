"""Benchmark decontamination: words of documents that repeat passages of test items.

The items' words go into one generalised suffix automaton.  A document's
words are streamed through it, which gives at every word the length of the
longest match that ends there; a match that covers a whole window of an item
(``window`` consecutive words, or all words of a shorter item) marks its
words as hit.  Time is linear in the document, whatever the number of items.
The items are split into automata of bounded size, each streamed over all
documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from careerscope.llm.arrow import utf8
from careerscope.llm.worker_models import one_at_a_time
from careerscope.sources.workspace import written

WINDOW_WORDS = 13
MIN_SHARE = 1 / 20
AUTOMATON_CHARS = 1_000_000

# Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_TO_WORDS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")  # the same words, with their places


def split_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters (lower-cased), digits and non-ASCII characters of a UTF-8 text."""
    return text.translate(_TO_WORDS).split()


class ItemAutomaton:
    """A generalised suffix automaton over the words of items, with their windows marked on its states."""

    def __init__(self, items: Iterable[tuple[str, bytes]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        known: dict[tuple[int, ...], list[str]] = {}
        for item, text in items:
            words = tuple(self.vocabulary.setdefault(w, len(self.vocabulary)) for w in split_words(text))
            if words:
                known.setdefault(words, []).append(item)
        for words in known:
            last = 0
            for w in words:
                last = self._extend(last, w)
        marks: list[dict[int, set[str]]] = [{} for _ in self.next]
        for words, names in known.items():
            for state, size in self._windows(words, min(window, len(words))):
                marks[state].setdefault(size, set()).update(names)
        # For each state, the marks of its own and of all its suffixes, shortest first.
        self.marks: list[tuple[tuple[int, set[str]], ...]] = [()] * len(self.next)
        for s in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.marks[s] = self.marks[self.link[s]] + tuple(sorted(marks[s].items(), key=lambda m: m[0]))

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The target of ``word`` from ``state``, cloned if it also stands for longer strings."""
        to = self.next[state][word]
        if self.length[to] == self.length[state] + 1:
            return to
        clone = self._state(self.length[state] + 1, self.link[to], dict(self.next[to]))
        self.link[to] = clone
        while state >= 0 and self.next[state].get(word) == to:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _windows(self, words: Iterable[int], size: int) -> Iterator[tuple[int, int]]:
        """The state of each run of ``size`` of the item's words."""
        state = 0
        for at, w in enumerate(words):
            state = self.next[state][w]
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            if at + 1 >= size:
                yield state, size

    def match(self, text: bytes) -> tuple[int, list[tuple[int, int]], list[str]]:
        """Number of words, disjoint spans [start, end) of hit words, and the items found."""
        words = split_words(text)
        following, link, length, marks = self.next, self.link, self.length, self.marks
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        state = size = 0
        for at, w in enumerate(map(self.vocabulary.get, words)):
            if w is None:
                state = size = 0
                continue
            to = following[state].get(w)
            while to is None and state:
                state = link[state]
                size = length[state]
                to = following[state].get(w)
            if to is None:
                continue
            state, size = to, size + 1
            for need, names in marks[state]:
                if need <= size:
                    items |= names
                    start = at + 1 - need
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, at + 1))
        return len(words), spans, sorted(items)


@one_at_a_time
def _worker_automaton(items: tuple[tuple[str, bytes], ...], window: int) -> ItemAutomaton:
    """A worker builds an automaton once and keeps it from task to task."""
    return ItemAutomaton(items, window)


_MATCHES = "n_words bigint, spans array<struct<start: int, end: int>>, items array<string>"


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                       automaton_chars: int = AUTOMATON_CHARS) -> DataFrame:
    """(doc_id, n_words, spans, items): per document, its words found in ``benchmark`` and the items they come from.

    ``spans`` are word positions [start, end), disjoint and ascending;
    ``items`` are item ids as sorted strings.  NULL, empty or wordless texts
    have no words; items without words or id are never found; items with
    equal texts are found together.  With an empty benchmark nothing is hit.
    """
    items = benchmark.where("text is not null and item_id is not null").select(
        F.col("item_id").cast("string").alias("item_id"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // automaton_chars + 1
    kind = documents.schema["doc_id"].dataType.simpleString()

    def matcher(block: int):
        mine = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        rows = tuple(sorted((r.item_id, r.text.encode()) for r in mine.collect()))

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = _worker_automaton(rows, window)
            for b in batches:
                found = [automaton.match(t) for t in utf8(b, "text")]
                counts, spans, names = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays([
                    b.column("doc_id"), b.column("text_hash"), pa.array(counts, pa.int64()),
                    pa.array([[{"start": s, "end": e} for s, e in x] for x in spans],
                             pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                    pa.array(names, pa.list_(pa.string()))], ["doc_id", "text_hash", "n_words", "spans", "items"])
        return run

    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    parts = [texts.mapInArrow(matcher(k), f"doc_id {kind}, text_hash bigint, {_MATCHES}") for k in range(blocks)]
    if blocks == 1:
        return parts[0].drop("text_hash")
    both = parts[0]
    for p in parts[1:]:
        both = both.union(p)
    # Rows that repeat id and text have equal matches; they are merged once and then repeated again.
    joined = both.groupBy("doc_id", "text_hash").agg(
        (F.count("*") / blocks).cast("int").alias("copies"), F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    merged = """aggregate(spans, cast(array() as array<struct<start: int, end: int>>), (kept, s) ->
        if(size(kept) > 0 and element_at(kept, -1).end >= s.start,
           concat(slice(kept, 1, size(kept) - 1), array(named_struct(
               'start', element_at(kept, -1).start, 'end', greatest(element_at(kept, -1).end, s.end)))),
           concat(kept, array(s))))"""
    rows = joined.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return rows.select("doc_id", "n_words", F.expr(merged).alias("spans"), "items")


def _hit_words() -> Column:
    return F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)")


def _contaminated(min_share: float) -> Column:
    return (_hit_words() > 0) & (_hit_words() * round(1 / min_share) >= F.col("n_words"))


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated) per document.

    A document is contaminated if hit words make up at least ``min_share`` of
    its words.  ``items_sha256`` is the hash of the item ids found,
    comma-joined.  For odd texts and items see :func:`benchmark_overlaps`.
    """
    return benchmark_overlaps(documents, benchmark).select(
        "doc_id", "n_words", _hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), _contaminated(min_share).alias("contaminated"))


@arrow_udf(T.StringType())
def cut_hits(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without the words in their spans and what stands between these words."""
    out = []
    for text, found in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
        words, kept, at = [m.span() for m in _WORD.finditer(text)], [], 0
        for s in found:
            kept.append(text[at:words[s["start"]][0]])
            at = words[s["end"] - 1][1]
        out.append(b"".join([*kept, text[at:]]).decode())
    return pa.array(out, pa.string())


def without_overlaps(documents: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """``documents`` without the contaminated ones, and with all hit words cut from the others' texts.

    All columns stay, and texts without hits are as before.  Each row needs a
    doc_id of its own.  Where the words around a cut make up a new hit, that
    is cut too.
    """
    def hits(of: DataFrame) -> DataFrame:
        return written(benchmark_overlaps(of, benchmark).where("size(spans) > 0"), "overlaps")

    def clean(of: DataFrame, found: DataFrame) -> DataFrame:
        return of.join(found, of["doc_id"] == found["doc_id"], "left_anti")

    def cut(of: DataFrame, found: DataFrame) -> DataFrame:
        rows = of.join(found, of["doc_id"] == found["doc_id"])
        text = cut_hits(of["text"], found["spans"]).alias("text")
        return written(rows.select(*[text if c == "text" else of[c] for c in of.columns]), "cut")

    found = hits(documents)
    kept, rest = clean(documents, found), cut(documents, found.where(~_contaminated(min_share)))
    while not (found := hits(rest)).isEmpty():
        kept, rest = kept.unionByName(clean(rest, found)), cut(rest, found)
    return kept.unionByName(rest)


def find_contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap of every document of ``folder`` with the items of its benchmark table."""
    return contaminated_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                                  spark.read.parquet(f"{folder}/benchmark.parquet"))

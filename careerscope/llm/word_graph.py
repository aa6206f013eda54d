"""Passages that repeat across documents, found in a compacted de Bruijn graph of words.

Every run of ``WINDOW_WORDS`` words is an edge of the graph.  Edges that follow
each other in a text and share their least ``ANCHOR_WORDS``-word run, the
anchor, form a path of up to ``WINDOW_WORDS`` - ``ANCHOR_WORDS`` + 1 edges,
which travels as one row:

1. Paths are sorted by anchor, path and document.  A path whose documents
   follow each other there is nonbranching: all its edges repeat together, and
   the first document is their source.
2. An anchor with several paths is a branch.  Only there are paths opened into
   their edges again, once per path, in its first document; a join finds the
   edges that an earlier document has.
3. Each document gets the repeated paths and edges back by a join, looks them
   up at their places in its own text, and cuts the words they cover.

Rows are split over tasks by anchor, path and document, so a passage that a
third of all documents have is no task of its own.  A task cannot see the
document before its first row, so the first and last path of each task count
as branches.  Two different paths are taken for one only if both their anchors
and their own 64-bit hashes agree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careerscope.llm.arrow import ragged, slices, utf8
from careerscope.sources.workspace import written

WINDOW_WORDS = 13
ANCHOR_WORDS = 6
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xC2B2AE3D27D4EB4F)


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` of the hashed words."""
    count = max(0, len(words) - size + 1)
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out = out * _BASE + words[i:i + count]
    return (out ^ (out >> np.uint64(31))) * _MIX


class WordPaths:
    """The words of some texts and the graph's edges and paths in them.

    ``edge`` and ``place``: hash and first word of each window; ``first`` and
    ``edges``: first edge and number of edges of each path, with its ``anchor``
    and ``path`` hashes.  Places count through all texts; text i has the words
    from ``starts[i]`` to ``starts[i + 1]``.
    """

    def __init__(self, texts: list[bytes]):
        self.words = [t.split() for t in texts]
        self.starts = np.concatenate([[0], np.cumsum([len(w) for w in self.words], dtype=np.int64)])
        total, width = int(self.starts[-1]), WINDOW_WORDS - ANCHOR_WORDS + 1
        hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(self.words)), np.uint64, total)
        self.place = ragged(self.starts[:-1], np.maximum(0, np.diff(self.starts) - WINDOW_WORDS + 1))
        runs = _runs(hashed, ANCHOR_WORDS)
        least, at = runs[self.place], self.place.copy()
        for i in range(1, width):
            less = runs[self.place + i] < least
            least, at = np.where(less, runs[self.place + i], least), np.where(less, self.place + i, at)
        self.edge = _runs(hashed, WINDOW_WORDS)[self.place]
        self.first = np.flatnonzero(np.diff(at, prepend=-1))
        self.edges = np.diff(self.first, append=len(at))
        self.anchor = least[self.first]
        last = self.edge[self.first + self.edges - 1]
        self.path = (self.edge[self.first] * _BASE + last) * _MIX + self.edges.astype(np.uint64)

    def owner(self, edge: np.ndarray) -> np.ndarray:
        """The text of each of the numbered edges."""
        return np.searchsorted(self.starts, self.place[edge], side="right") - 1


def _paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in slices(batches, "text"):
        found = WordPaths(utf8(b, "text"))
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.anchor.view(np.int64)), pa.array(found.path.view(np.int64)),
             b.column("doc_id").take(pa.array(found.owner(found.first)))], ["anchor", "path", "doc_id"])


def _compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, hash, repeats) of sorted paths: all that an earlier document has, and the first of each path at a branch."""
    head, branch = None, True  # the first row of the newest path, and whether its anchor is known to have others
    for b in batches:
        if not b.num_rows:
            continue
        rows = pa.Table.from_batches([b] if head is None else [head, b]).combine_chunks().to_batches()[0]
        anchor, path = (rows.column(c).to_numpy() for c in ("anchor", "path"))
        new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (path[1:] != path[:-1])])
        heads = np.flatnonzero(new)
        doc = rows.column("doc_id")
        repeats = pc.not_equal(doc, doc.take(pa.array(heads[np.cumsum(new) - 1])))
        again = anchor[heads[1:]] == anchor[heads[:-1]]
        branches = np.concatenate([[branch], again]) | np.concatenate([again, [False]])
        head, branch = rows.slice(heads[-1], 1), bool(branches[-1])
        opened = heads[:-1][branches[:-1]]
        yield _found(rows.filter(repeats), True)
        yield _found(rows.take(pa.array(opened)), False)
    if head is not None:
        yield _found(head, False)


def _found(rows: pa.RecordBatch, repeats: bool) -> pa.RecordBatch:
    flags = pa.array([repeats] * rows.num_rows, pa.bool_())
    return pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("path"), flags], ["doc_id", "hash", "repeats"])


def _edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, hash) of each text's edges on its wanted paths."""
    for b in slices(batches, "text"):
        found = WordPaths(utf8(b, "text"))
        wanted = _among(found, found.first, found.path, b.column("hashes"))
        edge = ragged(found.first[wanted], found.edges[wanted])
        yield pa.RecordBatch.from_arrays([b.column("doc_id").take(pa.array(found.owner(edge))),
                                          pa.array(found.edge[edge].view(np.int64))], ["doc_id", "hash"])


def _among(found: WordPaths, edge: np.ndarray, hashes: np.ndarray, wanted: pa.ListArray) -> np.ndarray:
    """Which of the ``hashes``, that stand at the numbered edges, are among those wanted for their text."""
    owner, out = found.owner(edge), np.zeros(len(edge), bool)
    ends = np.searchsorted(owner, np.arange(len(wanted) + 1))
    for i in np.flatnonzero(pc.fill_null(pc.list_value_length(wanted), 0).to_numpy(zero_copy_only=False)):
        mine = slice(ends[i], ends[i + 1])
        out[mine] = np.isin(hashes[mine], wanted[i].values.to_numpy().view(np.uint64))
    return out


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in slices(batches, "text"):
        found, wanted = WordPaths(utf8(b, "text")), b.column("hashes")
        edges = np.arange(len(found.edge))
        repeats = _among(found, edges, found.edge, wanted)
        whole = _among(found, found.first, found.path, wanted)
        repeats[ragged(found.first[whole], found.edges[whole])] = True
        # A word is covered if more repeated windows started than ended before it.
        starts = found.place[repeats]
        change = np.bincount(starts, minlength=found.starts[-1] + 1) - np.bincount(
            starts + WINDOW_WORDS, minlength=found.starts[-1] + 1)
        covered = np.cumsum(change) > 0
        kept, removed = [], []
        for words, at in zip(found.words, found.starts.tolist()):
            gone = covered[at:at + len(words)]
            removed.append(int(gone.sum()))
            kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if removed[-1] else words))
        yield pa.RecordBatch.from_arrays(
            [b.column("doc_id"), pa.array(np.diff(found.starts)), pa.array(removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])


def without_repeated_windows(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) per document: its text without the words that an earlier one has.

    A word goes if it lies in a run of ``WINDOW_WORDS`` words that also stands
    in a document with a smaller doc_id.  Runs are judged on the texts as
    given.  Words are parted by ASCII white space; ``kept`` joins those left
    by one space.  NULL and empty texts have no words.  Every row gives a row.
    Documents that share a doc_id are not earlier than each other, and each
    loses what an earlier document has; those without one come before none
    and lose nothing.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", "text")
    named = texts.where("doc_id is not null")
    order = ["anchor", "path", "doc_id"]
    paths = named.mapInArrow(_paths, f"anchor bigint, path bigint, doc_id {kind}")
    ordered = paths.repartitionByRange(*order).sortWithinPartitions(*order)
    found = written(ordered.mapInArrow(_compared, f"doc_id {kind}, hash bigint, repeats boolean"), "word-paths")

    def by_document(rows: DataFrame) -> DataFrame:
        return rows.groupBy("doc_id").agg(F.collect_set("hash").alias("hashes"))

    edges = named.join(by_document(found.where("not repeats")), "doc_id").select("doc_id", "text", "hashes").mapInArrow(
        _edges, f"doc_id {kind}, hash bigint")
    edges = written(edges, "word-edges")
    sources = edges.groupBy("hash").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last")).where(
        "source < last").select("hash", "source")
    repeated = edges.join(sources, "hash").where("doc_id > source").select("doc_id", "hash")
    marks = by_document(found.where("repeats").select("doc_id", "hash").union(repeated))
    return texts.join(marks, "doc_id", "left").select("doc_id", "text", "hashes").mapInArrow(
        _cut, f"doc_id {kind}, n_words bigint, n_removed bigint, kept string")


def remove_repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document of ``folder``, with the hash of the words kept."""
    found = without_repeated_windows(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

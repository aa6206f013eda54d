"""Exact ranked search: the documents whose words fit each query best.

A document's words that any query asks for form a vector of impacts, a query's
words one of weights, and their product is the score.  Each task sorts its
vectors by length, longest first, and takes them in buckets:

* a query skips a bucket if its own length times the longest vector there
  cannot reach the score of its last hit so far (Cauchy-Schwarz), and with it
  all later buckets;
* inside a bucket the coordinates of words that few queries share are added up
  exactly and the rest is bounded by the lengths that remain;
* pairs that may still reach a hit are scored again in whole numbers.

The best of all tasks are then ranked per query.  Queries are taken in blocks of
bounded size, each against all documents, so the number of queries is free.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from careerscope.llm.arrow import ragged, slices, utf8
from careerscope.llm.benchmark_overlap import split_words
from careerscope.sources.workspace import written

HITS = 20
BLOCK_CHARS = 500_000
BUCKET_PAIRS = 400_000
COMMON_SHARE = 1 / 8


@dataclass
class Queries:
    """Weights of some queries: entry k says that query ``query[k]`` has word ``word[k]`` ``count[k]`` times."""

    query: np.ndarray
    word: np.ndarray
    count: np.ndarray
    size: int
    words: int

    @classmethod
    def of(cls, texts: list[bytes]) -> tuple[Queries, dict[bytes, int]]:
        """The queries and the number of each of their words."""
        numbers: dict[bytes, int] = {}
        rows = [(q, numbers.setdefault(w, len(numbers)), n) for q, t in enumerate(texts)
                for w, n in Counter(split_words(t)).items()]
        query, word, count = np.array(rows, np.int64).reshape(-1, 3).T
        return cls(query, word, count, len(texts), len(numbers)), numbers


def term_vectors(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, words, counts): each text's number of words, and how often it has each of the numbered ones.

    Texts without words, among them NULL, are left out.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            words = [split_words(t) for t in utf8(b, "text")]
            n = np.array([len(w) for w in words], np.int64)
            found = np.fromiter(map(numbers.get, chain.from_iterable(words), repeat(-1)), np.int64, int(n.sum()))
            owner = np.repeat(np.arange(len(n)), n)[found >= 0]
            keys, counts = np.unique(owner * len(numbers) + found[found >= 0], return_counts=True)
            ends = pa.array(np.searchsorted(keys, np.arange(len(n) + 1) * len(numbers)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32)))
                     for x in (keys % max(1, len(numbers)), counts)]
            rows = pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(n), *lists], ["doc_id", "n", "words", "counts"])
            yield rows.filter(pa.array(n > 0))

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n bigint, words array<int>, counts array<int>")


def word_weights(vectors: DataFrame, words: int, documents: int) -> np.ndarray:
    """The weight of each numbered word: the rarer, the greater."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(words, np.int64)
        for b in batches:
            seen += np.bincount(b.column("words").flatten().to_numpy(), minlength=words)
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(seen[held])], ["word", "n"])

    counted = vectors.select("words").mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    weights = np.zeros(words, np.int64)
    for r in counted.collect():  # at most the words of a block of queries
        weights[r.word] = math.floor(1000 * math.log((2 * documents + 2) / (2 * r.n + 1)))
    return weights


def _flat(b: pa.RecordBatch, values: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, word, value) of the vectors in a batch."""
    sizes = pc.list_value_length(b.column("words")).to_numpy(zero_copy_only=False).astype(np.int64)
    return (np.repeat(np.arange(b.num_rows), sizes), b.column("words").flatten().to_numpy().astype(np.int64),
            b.column(values).flatten().to_numpy().astype(np.int64))


def impacts(vectors: DataFrame, weights: np.ndarray, documents: int, total: int) -> DataFrame:
    """(doc_id, length, words, impacts): what each word counts for in a document, and the vector's length."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            row, word, count = _flat(b, "counts")
            size = 75 + 25 * b.column("n").to_numpy() * documents // total
            impact = 1_000_000_000 * count // (1000 * count + 12 * size[row])
            length = np.sqrt(np.bincount(row, weights[word] * impact.astype(float) ** 2, minlength=b.num_rows))
            ends = pa.array(np.searchsorted(row, np.arange(b.num_rows + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (word, impact)]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(length), *lists],
                                             ["doc_id", "length", "words", "impacts"])

    kind = vectors.schema["doc_id"].dataType.simpleString()
    return vectors.mapInArrow(run, f"doc_id {kind}, length double, words array<int>, impacts array<int>")


class BucketSearch:
    """The best ``hits`` documents per query among vectors that come longest first."""

    def __init__(self, queries: Queries, weights: np.ndarray, hits: int):
        self.hits, self.size, self.words = hits, queries.size, queries.words
        worth = queries.count * weights[queries.word]
        squares = (queries.count ** 2 * weights[queries.word]).astype(float)
        common = np.bincount(queries.word, minlength=queries.words) > COMMON_SHARE * queries.size
        self.common, self.weights = common, weights
        self.length = np.sqrt(np.bincount(queries.query, squares, minlength=queries.size))
        self.common_length = np.sqrt(np.bincount(queries.query, squares * common[queries.word], minlength=queries.size))
        # By query for exact scores, by word for the coordinates that few queries share.
        self.starts = np.searchsorted(queries.query, np.arange(queries.size + 1))
        self.word, self.worth = queries.word, worth
        rare = np.flatnonzero(~common[queries.word])
        rare = rare[np.argsort(queries.word[rare], kind="stable")]
        self.rare_starts = np.searchsorted(queries.word[rare], np.arange(queries.words + 1))
        self.rare_query, self.rare_worth = queries.query[rare], worth[rare].astype(float)
        self.least = np.zeros(queries.size, np.int64)  # a hit must score as much
        self.best: pa.Table | None = None

    def add(self, vectors: pa.RecordBatch) -> None:
        """Takes the next vectors, none longer than those before."""
        at, step = 0, 64
        lengths = vectors.column("length").to_numpy()
        while at < len(lengths):
            open_ = self.length * lengths[at] * (1 + 1e-9) >= np.maximum(self.least, 1)
            if not open_.any():
                return
            self._bucket(vectors.slice(at, step), open_)
            at, step = at + step, min(2 * step, max(64, BUCKET_PAIRS // self.size))

    def _bucket(self, b: pa.RecordBatch, open_: np.ndarray) -> None:
        row, word, impact = _flat(b, "impacts")
        common = self.common[word]
        left = np.sqrt(np.bincount(row, common * self.weights[word] * impact.astype(float) ** 2, minlength=b.num_rows))
        sizes = np.diff(self.rare_starts)[word]
        pair = ragged(self.rare_starts[word], sizes)
        exact = np.bincount(np.repeat(row, sizes) * self.size + self.rare_query[pair],
                            np.repeat(impact, sizes) * self.rare_worth[pair], minlength=b.num_rows * self.size)
        most = exact.reshape(-1, self.size) + left[:, None] * self.common_length
        docs, queries = np.nonzero((most * (1 + 1e-9) >= np.maximum(self.least, 1)) & open_)
        scores = self._scores(docs, queries, row * self.words + word, impact)
        hit = scores >= np.maximum(self.least[queries], 1)
        if hit.any():
            self._keep(pa.table({"query": queries[hit], "score": scores[hit],
                                 "doc_id": b.column("doc_id").take(pa.array(docs[hit]))}))

    def _scores(self, docs: np.ndarray, queries: np.ndarray, keys: np.ndarray, impact: np.ndarray) -> np.ndarray:
        """Exact scores of pairs; ``keys`` are the ascending places of the impacts."""
        out, step = np.zeros(len(docs), np.int64), 20_000
        for at in range(0, len(docs), step):
            d, q = docs[at:at + step], queries[at:at + step]
            sizes = np.diff(self.starts)[q]
            entry = ragged(self.starts[q], sizes)
            wanted = np.repeat(d, sizes) * self.words + self.word[entry]
            place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            part = np.where(keys[place] == wanted, impact[place] * self.worth[entry], 0)
            sums = np.concatenate([[0], np.cumsum(part)])
            ends = np.cumsum(sizes)
            out[at:at + step] = sums[ends] - sums[ends - sizes]
        return out

    def _keep(self, found: pa.Table) -> None:
        rows = found if self.best is None else pa.concat_tables([self.best, found])
        rows = rows.take(pc.sort_indices(rows, [("query", "ascending"), ("score", "descending"), ("doc_id", "ascending")]))
        query = rows["query"].to_numpy()
        first = np.searchsorted(query, np.arange(self.size))
        rank = np.arange(len(query)) - first[query]
        last = rank == self.hits - 1
        self.least[query[last]] = rows["score"].to_numpy()[last]
        self.best = rows.filter(pa.array(rank < self.hits))


def _best_documents(documents: DataFrame, items: list[tuple], hits: int, item_kind: str) -> DataFrame:
    """(item, item_id, doc_id, score): candidates of each task for a block of queries."""
    queries, numbers = Queries.of([(text or "").encode() for _, text in items])
    vectors = written(term_vectors(documents, numbers), "term-vectors")
    stats = vectors.agg(F.count("*").alias("documents"), F.sum("n").alias("total")).first()
    weights = word_weights(vectors, queries.words, stats["documents"])
    ids = pa.array([i for i, _ in items])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = BucketSearch(queries, weights, hits)
        for b in batches:
            search.add(b)
        if search.best is not None:
            for b in search.best.combine_chunks().to_batches():
                item = b.column("query")
                yield pa.RecordBatch.from_arrays([item, ids.take(item), b.column("doc_id"), b.column("score")],
                                                 ["item", "item_id", "doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return impacts(vectors, weights, stats["documents"], stats["total"] or 1).sortWithinPartitions(F.desc("length")).mapInArrow(
        run, f"item bigint, item_id {item_kind}, doc_id {kind}, score bigint")


def search_documents(documents: DataFrame, items: DataFrame, hits: int = HITS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(item_id, rank, doc_id, score): for each row of ``items`` (item_id, text) its best documents, at most ``hits``.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case.  Rare words weigh more, repeats in a document count less and less,
    and a long document must have more of them; a word that the item repeats
    counts again.  Equal scores are ranked by doc_id, NULL last; documents
    that share no word with an item are none of its hits.  Items without words
    have no hits; items that repeat an id or a text have hits of their own.
    """
    items = items.select("item_id", "text").where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // block_chars + 1
    kept = written(items.withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks))), "items")
    found = None
    for k in range(blocks):
        rows = [(r.item_id, r.text) for r in kept.where(F.col("block") == k).collect()]
        part = _best_documents(documents, rows, hits, items.schema["item_id"].dataType.simpleString()).withColumn(
            "block", F.lit(k))
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("block", "item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= hits).select(
        "item_id", "rank", "doc_id", "score")


def find_documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` that fit each item of its benchmark table best."""
    return search_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                            spark.read.parquet(f"{folder}/benchmark.parquet"))

"""Passages that repeat across documents, found with a sparse suffix array and cut from all copies but the first.

Of each document's suffixes only those are retained that start at a
minimiser: the k-word run with the least hash among the runs of a passage of
``PASSAGE_WORDS`` words.  Equal passages choose the same run, so they meet at
the same suffix wherever they stand, and about one suffix in 21 is enough.

1. Suffixes whose first k words occur nowhere else are dropped.
2. The others are extended to the left and right: each passage that chose the
   suffix becomes a row with its hash, its document and its place.
3. These rows are sorted by hash, document and place, and neighbours are
   compared: a row equal to the one before it repeats an earlier passage.
   The sort splits a hot passage over tasks by document, so only the first
   row of a task needs the last one of the task before.

Runs of repeated passages join into the longest matches.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from careerscope.llm.arrow import slices, utf8
from careerscope.sources.workspace import written

PASSAGE_WORDS = 50
RUN_WORDS = 8
_WORD = re.compile(r"[^ \t-\r]+")
_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _rolling(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` of the hashed words."""
    out, have, power = words.copy(), 1, _BASE
    # Doubling: a run is its first half shifted past its second half.
    for bit in bin(size)[3:]:
        out, have = out[:-have] * power + out[have:] if len(out) > have else out[:0], 2 * have
        power = power * power
        if bit == "1":
            out, have = out[:-1] * _BASE + words[have:have + len(out) - 1] if len(out) > 1 else out[:0], have + 1
            power = power * _BASE
    return out ^ (out >> np.uint64(29))


def passages(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, place of the suffix it chooses, that suffix's hash) for each passage of a UTF-8 text, in order."""
    words = text.split()
    count = len(words) - PASSAGE_WORDS + 1
    if count < 1:
        return (np.zeros(0, np.uint64),) * 3
    with np.errstate(over="ignore"):
        hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        runs, whole = _rolling(hashed, RUN_WORDS), _rolling(hashed, PASSAGE_WORDS)
    view = np.lib.stride_tricks.sliding_window_view(runs, PASSAGE_WORDS - RUN_WORDS + 1)
    chosen = np.concatenate([view[i:i + 4096].argmin(axis=1) + np.arange(i, min(count, i + 4096))
                             for i in range(0, count, 4096)])
    return whole, chosen, runs[chosen]


def sparse_suffixes(documents: DataFrame) -> DataFrame:
    """(suffix, doc_id): the suffixes retained of each document, by the hash of their first ``RUN_WORDS`` words."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            chosen = [passages(t)[1:] for t in utf8(b, "text")]
            # Passages that follow each other mostly choose the same suffix.
            kept = [h[np.diff(place.astype(np.int64), prepend=-1) != 0] for place, h in chosen]
            owner = pa.array(np.repeat(np.arange(len(kept)), [len(c) for c in kept]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(kept).view(np.int64)),
                                              b.column("doc_id").take(owner)], ["suffix", "doc_id"])

    return documents.select("doc_id", "text").mapInArrow(run, "suffix bigint, doc_id bigint")


def _extended(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(passage, doc_id, place) of all passages around the ``suffixes`` of each document."""
    for b in slices(batches, "text"):
        for doc_id, text, wanted in zip(b.column("doc_id"), utf8(b, "text"), b.column("suffixes")):
            whole, _, chosen = passages(text)
            place = np.flatnonzero(np.isin(chosen, wanted.values.to_numpy().view(np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(whole[place].view(np.int64)), pa.array(np.full(len(place), doc_id.as_py())),
                 pa.array(place.astype(np.int32))], ["passage", "doc_id", "place"])


def _compare_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted rows, those whose passage has an earlier place (edge 0), and the first (1) and last (2) of the task."""
    names = ["passage", "doc_id", "place", "edge"]
    head = last = None
    for b in batches:
        if not b.num_rows:
            continue
        key, doc, place = (b.column(c).to_numpy() for c in names[:3])
        first = np.concatenate([[head is None or key[0] != head[0]], key[1:] != key[:-1]])
        at = np.maximum.accumulate(np.where(first, np.arange(len(key)), -1))  # the first row of the passage
        old = at < 0  # it is in a batch before
        from_doc, from_place = np.where(old, head[1] if head else 0, doc[at]), np.where(old, head[2] if head else 0, place[at])
        kept = (doc != from_doc) | (place != from_place)  # rows may repeat where doc_ids do
        yield pa.RecordBatch.from_arrays([*b.filter(pa.array(kept)).columns, pa.array(np.zeros(kept.sum(), np.int8))], names)
        if last is None:
            yield pa.RecordBatch.from_arrays([*b.slice(0, 1).columns, pa.array([1], pa.int8())], names)
        if not old[-1]:
            head = key[-1], doc[at[-1]], place[at[-1]]
        last = b.slice(len(key) - 1)
    if last is not None:
        yield pa.RecordBatch.from_arrays([*last.columns, pa.array([2], pa.int8())], names)


def repeated_passages(documents: DataFrame) -> DataFrame:
    """(doc_id, start, end): word positions [start, end) that repeat earlier text, as long as they go.

    Each of them consists of passages of ``PASSAGE_WORDS`` words that occur
    before, in a document with a smaller doc_id or earlier in the same one.
    Words are parted by ASCII white space.  Shorter, empty and NULL texts
    have no passages.  Rows without doc_id are left out, as they have no
    place in the order; rows that repeat a doc_id must repeat its text and
    count once.
    """
    spark, named = documents.sparkSession, documents.where("doc_id is not null").select("doc_id", "text")
    suffixes = written(sparse_suffixes(named), "suffixes")
    # Written, so that Spark can split a hot suffix in the join.
    shared = written(suffixes.groupBy("suffix").agg(F.count("*").alias("n")).where("n > 1").select("suffix"), "shared")
    wanted = suffixes.join(shared, "suffix", "left_semi").groupBy("doc_id").agg(
        F.collect_set("suffix").alias("suffixes"))
    rows = named.join(written(wanted, "shared-suffixes"), "doc_id").mapInArrow(
        _extended, "passage bigint, doc_id bigint, place int")
    order = ["passage", "doc_id", "place"]
    ordered = written(rows, "passages").repartitionByRange(*order).sortWithinPartitions(*order)
    marked = written(ordered.mapInArrow(_compare_neighbours, "passage bigint, doc_id bigint, place int, edge tinyint")
                     .withColumn("task", F.spark_partition_id()), "repeats")
    # A task's first row repeats an earlier place if the task before ended with the same passage.
    ends = marked.where("edge > 0").orderBy("task", "edge").collect()
    again = [(b.task,) for a, b in zip(ends, ends[1:]) if b.edge == 1 and a.passage == b.passage]
    again = spark.createDataFrame(again, "task int")
    repeats = marked.where("edge = 0").unionByName(marked.where("edge = 1").join(again, "task", "left_semi"))
    spans = repeats.groupBy("doc_id").agg(F.array_sort(F.collect_set("place")).alias("places"))
    return spans.select("doc_id", F.explode(joined_spans(F.col("places"))).alias("s")).select("doc_id", "s.*")


@arrow_udf(_SPANS)
def joined_spans(places: pa.Array) -> pa.Array:
    """The spans that passages at ascending places cover together."""
    out = []
    for p in places:
        at = p.values.to_numpy()
        new = np.flatnonzero(np.diff(at, prepend=at[0] - PASSAGE_WORDS - 1) > PASSAGE_WORDS)
        stop = np.append(new[1:], len(at)) - 1
        out.append([{"start": int(s), "end": int(e) + PASSAGE_WORDS} for s, e in zip(at[new], at[stop])])
    return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))


def without_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated passages cut from their texts; all rows and columns stay.

    What is left keeps its own white space.  Texts without repeats, NULL
    texts and rows without doc_id are as before.
    """
    spans = repeated_passages(documents).groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    whole = documents.select(F.struct("*").alias("row")).join(
        spans, F.col("row.doc_id") == spans.doc_id, "left")
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(cut_words(F.col("row.text"), F.col("spans")))
    return whole.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in documents.columns])


@arrow_udf(T.StringType())
def cut_words(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without the words in their spans."""
    out = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist()):
        if text is not None and found:
            words = [m.span() for m in _WORD.finditer(text)]
            kept, at = [], 0
            for s in (s for s in found if s["end"] <= len(words)):
                kept.append(text[at:words[s["start"]][0]])
                at = words[s["end"] - 1][1]
            text = "".join([*kept, text[at:]]).strip()
        out.append(text)
    return pa.array(out, pa.string())


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of a document of ``folder`` that repeats earlier text."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))

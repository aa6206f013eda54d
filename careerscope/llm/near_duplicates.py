"""Near duplicates by SimHash: documents whose fingerprints differ in few bits, and their groups.

Every distinct fingerprint is sent to all 64-bit values within half the
radius of it.  Two fingerprints within the radius meet at such a value, and
any two that meet there are within the radius, so sorting each meeting point
and linking neighbours loses no link and needs no pairs.  Copies share one
fingerprint and are folded before, and a meeting point holds as many
fingerprints as lie within half the radius of it (65 for a radius of 2).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from careerscope.llm.arrow import utf8
from careerscope.operators.components import connected_components
from careerscope.sources.workspace import written

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
CHUNK = 1 << 16


def simhash(text: bytes, shingle_words: int) -> int:
    """The signed 64-bit fingerprint of a UTF-8 text: a bit is set if over half its shingles' hashes set it."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words = [b" ".join(words)]
        shingle_words = 1
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle_words))))
    total, votes = len(words) - shingle_words + 1, np.zeros(64, np.int64)
    hashes = (xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles)
    while len(part := np.fromiter(islice(hashes, CHUNK), np.uint64)):
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint): one row per row of ``documents``; a NULL text has no words."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = pa.array([simhash(t, shingle_words) for t in utf8(b, "text")], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), found], ["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint bigint")


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): pairs of fingerprints within ``max_bits`` that connect all that are; an even number of bits."""
    if max_bits % 2:
        raise ValueError("max_bits must be even: fingerprints meet half way")
    flips = [sum(1 << i for i in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    flips = [f - (1 << 64) if f >> 63 else f for f in flips]
    met = distinct.select(F.col("fingerprint").alias("a"), F.explode(F.lit(flips).cast("array<bigint>")).alias("flip"))
    met = met.select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("point"))
    met = met.withColumn("b", F.lag("a").over(Window.partitionBy("point").orderBy("a")))
    return met.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).select("a", "b")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``documents``.

    ``component_id`` is the least doc_id reachable over links of at most
    ``max_bits`` differing bits; documents without words (empty, blank or
    NULL text) have fingerprint 0 and are linked like any other.  A row
    without doc_id belongs to its group but never names it.  Rows that
    repeat a doc_id each give a row.  An empty table gives an empty result.
    """
    prints = written(fingerprints(documents, shingle_words), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(fingerprint_links(firsts, max_bits), "a", "b")
    labels = firsts.join(groups, firsts.fingerprint == groups.node, "left").select(
        "fingerprint", "first", F.coalesce("component_id", "fingerprint").alias("root"))
    least = labels.groupBy("root").agg(F.min("first").alias("component_id"))
    named = labels.join(least, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document of ``folder``."""
    found = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))

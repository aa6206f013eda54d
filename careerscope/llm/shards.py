"""Shards of bounded size by extendible hashing.

A directory, indexed by the first bits of a document's hash, names its shard.
It starts as one shard of everything; only shards over the limit are split on
one more bit, until each fits.  The sizes of all shards that can come about
are summed from one narrow aggregate over hash prefixes, so documents move
once, when they are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careerscope.sources.workspace import new_run_dir, written

MAX_BYTES = 64 << 20
SPARE_BITS = 3
HASH_BITS = 60


def _first_bits(bits: int) -> Column:
    return F.shiftright("hash", HASH_BITS - bits).alias("prefix")


def shard_directory(hashed: DataFrame, max_bytes: int) -> list[tuple[int, DataFrame]]:
    """The directory for rows of (hash, bytes): tables (prefix, shard), each with the bits of its prefixes.

    A shard is named by a ``b`` and the hash bits its rows share.  One table
    serves unless hashes are very uneven; a later one covers prefixes that
    are over the limit in those before it.  Rows that agree in all
    ``HASH_BITS`` bits cannot be parted and stay together, whatever their size.
    """
    tables: list[tuple[int, DataFrame]] = []
    left, known, bits = hashed, -1, 0
    while known < HASH_BITS and (total := left.agg(F.sum("bytes")).first()[0]) is not None:
        bits = min(HASH_BITS, bits + (total // max_bytes).bit_length() + SPARE_BITS)
        leaves = written(left.groupBy(_first_bits(bits)).agg(F.sum("bytes").alias("bytes")), "prefixes")
        levels = leaves.select("prefix", "bytes", F.explode(F.sequence(F.lit(known + 1), F.lit(bits))).alias("depth"))
        levels = levels.withColumn("node", F.expr(f"shiftright(prefix, {bits} - depth)"))
        fits = levels.groupBy("depth", "node").agg(F.sum("bytes").alias("size")).where(
            (F.col("size") <= max_bytes) | (F.col("depth") == HASH_BITS))
        named = levels.join(fits, ["depth", "node"]).groupBy("prefix").agg(F.min("depth").alias("depth"))
        name = F.expr(f"concat('b', left(lpad(bin(prefix), {bits}, '0'), depth))")
        tables.append((bits, written(named.select("prefix", name.alias("shard")), "directory")))
        over = leaves.join(tables[-1][1], "prefix", "left_anti").select("prefix")
        left, known = left.select("*", _first_bits(bits)).join(over, "prefix", "left_semi").select("hash", "bytes"), bits
    return tables


def write_shards(documents: DataFrame, path: str, max_bytes: int = MAX_BYTES) -> None:
    """Write ``documents`` to ``path``, a Parquet table with a folder ``shard=...`` for each shard.

    The texts of a shard take at most ``max_bytes`` of UTF-8, unless one text
    alone is longer: it then has its own shard.  The hash covers id and text,
    so only rows that repeat both cannot be parted.  NULL texts take no
    bytes.  A column of ``documents`` named shard is written as ``shard_``.
    An empty table gives an empty table.
    """
    rows = documents.withColumnRenamed("shard", "shard_") if "shard" in documents.columns else documents
    key = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    placed = rows.select(F.struct("*").alias("row"), key.alias("hash"))
    shard = F.lit(None).cast("string")
    for i, (bits, table) in enumerate(shard_directory(documents.select(key.alias("hash"), size.alias("bytes")), max_bytes)):
        table = table.select(F.col("prefix").alias(f"prefix{i}"), F.col("shard").alias(f"shard{i}"))
        placed = placed.join(table, _first_bits(bits) == F.col(f"prefix{i}"), "left")
        shard = F.coalesce(shard, f"shard{i}")
    placed.select("row.*", shard.alias("shard")).hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents of ``folder`` in shards and list them as read back: doc_id, shard and bytes of text."""
    documents, path = spark.read.parquet(f"{folder}/documents.parquet"), new_run_dir(spark, "shards")
    write_shards(documents, path)
    read = spark.read.schema(documents.select("*", F.lit("").alias("shard")).schema).parquet(path)
    return read.select("doc_id", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))

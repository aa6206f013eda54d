"""From raw documents to token ids, in stages that each work on what the one before kept.

``run`` applies all of them to the documents of a folder.  Each stage's
result is written to the shared folder and read back, so a lost executor
costs a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careerscope.llm.benchmark_overlap import without_overlaps
from careerscope.llm.language_id import UNDETERMINED, held_out, predict_languages
from careerscope.llm.near_duplicates import near_duplicate_groups
from careerscope.llm.pieces import round_trip, tokenizer_file
from careerscope.llm.repeated_passages import without_repeats
from careerscope.sources.workspace import written


def _own_ids(documents: DataFrame) -> bool:
    """Whether every row has a doc_id that no other row has."""
    count = documents.agg(F.count("*").alias("rows"), F.count_distinct("doc_id").alias("ids")).first()
    return count["rows"] == count["ids"]


def _numbered(documents: DataFrame) -> DataFrame:
    """(row, doc): each row of ``documents`` with a number of its own.

    That is its doc_id where these are unique; otherwise the numbers are
    written with the rows, so that they stay the same.
    """
    doc = F.struct("*").alias("doc")
    if _own_ids(documents):
        return documents.select(F.col("doc_id").alias("row"), doc)
    return written(documents.select(F.monotonically_increasing_id().alias("row"), doc), "rows")


def _texts(rows: DataFrame, key: str) -> DataFrame:
    """(doc_id, text, doc): numbered rows with ``key`` as doc_id; ``doc`` holds the other columns."""
    return rows.select(F.col(key).alias("doc_id"), "doc.text", F.col("doc").dropFields("text").alias("doc"))


def _documents(found: DataFrame, columns: list[str]) -> DataFrame:
    """The documents of :func:`_texts` again, with their texts as they are now."""
    return found.select(*[F.col("text" if c == "text" else f"doc.`{c}`") for c in columns])


def _without(rows: DataFrame, numbers: DataFrame) -> DataFrame:
    """The documents of numbered ``rows`` but those whose number is in ``numbers``."""
    gone = written(numbers.toDF("gone"), "rejected")
    return rows.join(gone, rows["row"] == gone["gone"], "left_anti").select("doc.*")


def _place() -> list[Column]:
    """What orders numbered rows: the doc_id, rows without one last, then the number."""
    return [F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id"), F.col("row")]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of no language: NULL texts and those without letters."""
    labelled = docs.where(~held_out())
    if labelled.where("lang is not null and text is not null").isEmpty():  # no language can be learnt
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = _numbered(docs)
    found = predict_languages(rows.select(F.col("row").alias("doc_id"), "doc.text"), labelled)
    return _without(rows, found.where(F.col("lang_pred") == UNDETERMINED).select("doc_id"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group, that with the least doc_id."""
    rows = _numbered(docs)
    groups = near_duplicate_groups(rows.select(F.struct(*_place()).alias("doc_id"), "doc.text"))
    return _without(rows, groups.where("doc_id.row <> component_id.row").select("doc_id.row"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 50 words and more that an earlier document has; all rows stay."""
    if _own_ids(docs):
        return without_repeats(docs)
    # Rows without a doc_id of their own are told apart by their place in the order.
    rows = _numbered(docs)
    places = written(rows.select(*_place()).orderBy("unnamed", "doc_id", "row").select(
        "row", F.monotonically_increasing_id().alias("place")), "places")
    return _documents(without_repeats(written(_texts(rows.join(places, "row"), "place"), "placed")), docs.columns)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more repeats items of the benchmark table; cuts such passages from the others."""
    rows = _texts(_numbered(docs), "row")
    return _documents(without_overlaps(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet")), docs.columns)


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, n_pieces, ids, text): the SentencePiece ids of each text that is left, and the text that they decode to."""
    return round_trip(docs, tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark", remove_benchmark_items),
    ("encoding", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages on the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

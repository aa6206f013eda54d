"""Reading warehouse tables and landed feeds by name from a folder of Parquet files."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from careerscope.sources.schemas import TABLES


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, casting to the declared types.

    Unknown columns are dropped, missing ones added as NULL (header names are
    matched after trimming).
    """
    present = {c.strip().lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = present.get(f.name)
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f"`{src}`").cast(f.dataType).alias(f.name))
    return df.select(cols)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with its declared schema."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return conform(df, TABLES[name]) if name in TABLES else df


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The declared columns of a Parquet table; None when the path does not exist."""
    try:
        return spark.read.schema(schema).parquet(path).select(schema.fieldNames())
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


class Tables:
    """Named access to the tables of one folder, e.g. ``Tables(spark, d).job_listings``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)


def read_csv_feed(spark: SparkSession, path: str | list[str], columns: list[str], multi_line: bool = False) -> DataFrame:
    """A landed CSV feed with a header, every field as text, selected by name, and ``position`` to order its records.

    ``path`` is a file, a folder of parts in name order, or a list of files with the same header.  Quotes are escaped
    by doubling and outer spaces kept.  Spark splits a large file over tasks
    unless ``multi_line`` says that fields may hold line breaks.  A missing
    file is an error.  Placeholder tokens are left to the feed's own rule.
    """
    df = (spark.read.option("header", True).option("multiLine", multi_line).option("escape", '"')
          .option("inferSchema", False).csv(path))
    present = {c.strip(): c for c in df.columns}
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{path if isinstance(path, str) else path[0]} lacks columns: {', '.join(missing)}")
    # Within a task's part of a file the id ascends with the records.
    position = F.format_string("%s %020d %020d", "_metadata.file_path", "_metadata.file_block_start",
                               F.monotonically_increasing_id())
    return df.select(*[F.col(f"`{present[c]}`").alias(c) for c in columns], position.alias("position"))


def _file_path() -> Column:
    """The path of a row's file as it is given to a reader, without the escapes that Spark reports it with."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def _without_store(path: str) -> str:
    return re.sub(r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "", path).rstrip("/")


def read_csv_feeds(spark: SparkSession, paths: list[str], columns: list[str]) -> DataFrame:
    """``read_csv_feed`` over many files or folders of parts at once, with ``turn``, the place of each in ``paths``.

    Files with the same header are read together, whatever their number.
    Fields may hold line breaks.  A missing or empty file is an error, and so
    is a missing header.
    """
    lines = spark.read.text(sorted(set(paths))).where("trim(value) <> ''").select(
        "value", _file_path().alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"))
    first = F.min_by("value", F.struct("block", "line"))
    headers: dict[tuple, list[str]] = {}
    turns, found = [], set()
    places: dict[str, list[int]] = {}
    for n, path in enumerate(paths):
        places.setdefault(_without_store(path), []).append(n)
    for file, header in lines.groupBy("file").agg(first).collect():  # one row per file
        # A header that goes on in the next line is known by its first line only; its file is read alone.
        headers.setdefault((header, file if header.count('"') % 2 else ""), []).append(file)
        own = _without_store(file)
        for n in [*places.get(own, []), *places.get(own.rpartition("/")[0], [])]:
            turns.append((file, n))
            found.add(n)
    if empty := [path for n, path in enumerate(paths) if n not in found]:
        raise ValueError(f"{empty[0]} lacks columns: {', '.join(columns)}")
    parts = [read_csv_feed(spark, files, columns, multi_line=True).withColumn("file", _file_path())
             for files in headers.values()]
    return reduce(DataFrame.unionAll, parts).join(
        F.broadcast(spark.createDataFrame(turns, "file string, turn int")), "file").drop("file")

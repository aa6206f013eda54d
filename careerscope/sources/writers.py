"""Writing tables, exports and extract files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from careerscope.sources.schemas import ddl
from careerscope.sources.tables import read_parquet_table


TABLE_COMMENTS = {"job_listings": "Job adverts, one row per advert and load date"}


def ensure_table(spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: Sequence[str] = ()) -> DataFrame:
    """Create an empty Parquet table with the declared schema if ``path`` holds none; return it."""
    existing = read_parquet_table(spark, path, schema)
    if existing is not None:
        return existing
    writer = spark.createDataFrame([], schema).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(schema).parquet(path)


def create_catalog_table(spark: SparkSession, name: str, schema: T.StructType, path: str,
                         partition_by: Sequence[str] = ()) -> None:
    """CREATE TABLE IF NOT EXISTS over a Parquet location, with table and column comments."""
    part = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    text = TABLE_COMMENTS.get(name.split(".")[-1])
    comment = f" COMMENT '{text}'" if text else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl(schema)}) USING parquet{part} LOCATION '{path}'{comment}")


def write_csv_export(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """UTF-8 CSV with a header; quotes escaped by doubling, white space kept."""
    (df.write.mode("overwrite").partitionBy(*partition_by)
       .option("header", True).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def write_json_lines(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.json(path)


def publish(staged: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace the partitions that ``staged`` has rows for, and no others.

    Spark writes the new files beside the table and moves them in when all are
    complete, so a publish that stops leaves the old rows.
    """
    staged.write.mode("overwrite").partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic").parquet(path)

"""Streaming jobs over landed pages, adverts and layoff notices.

Only the load of job pages keeps state between micro-batches (see
``streaming.advert_state``).  The other jobs reduce each batch on its own and
write it to its own partition of a parts table; the parts are combined when
they are read.  So a late row counts like any other, however late it is, and
a batch that runs again after a stop replaces its own part.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careerscope.functions.dates import week_start
from careerscope.operators.dedupe import keep_first
from careerscope.operators.merge import upsert
from careerscope.operators.quality import constraint_violations
from careerscope.plans import feeds
from careerscope.plans.loads import layoff_batch
from careerscope.sources.schemas import (
    JOB_KEY, JOB_LENGTH_LIMITS, JOB_LISTINGS, JOB_NOT_NULL, JOB_PAGES, LAYOFF_KEY, WARN_EVENTS, WARN_NOTICES,
)
from careerscope.sources.tables import read_parquet_table
from careerscope.sources.workspace import written
from careerscope.sources.writers import ensure_table, publish
from careerscope.streaming.advert_state import (
    OFFERS, OPEN_DAYS, PAGE_IDS, PARSED_PAGES, adverts_at, chosen_offers, offers_before_stop, page_offers,
)


def landed_stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int | None = None):
    """A stream of the Parquet files landing in ``landing`` (a folder or a glob), oldest first."""
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(landing)


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything landed so far, then stop (resumes from ``checkpoint`` next time)."""
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def write_partition(df: DataFrame, path: str, *by: str) -> None:
    """Write the partitions of ``df``, replacing those of the same value and no others."""
    publish(df, path, by)


def stream_parts(stream: DataFrame, reduce: Callable[[DataFrame], DataFrame], work_dir: str) -> DataFrame:
    """``reduce`` applied to each micro-batch; returns the parts of all batches so far."""
    def process(batch: DataFrame, number: int) -> None:
        write_partition(reduce(batch).withColumn("batch", F.lit(number)), f"{work_dir}/parts", "batch")

    schema = reduce(stream.sparkSession.createDataFrame([], stream.schema)).schema
    run_available(stream.writeStream.foreachBatch(process), f"{work_dir}/checkpoint")
    parts = read_parquet_table(stream.sparkSession, f"{work_dir}/parts", schema)
    return stream.sparkSession.createDataFrame([], schema) if parts is None else parts.select(schema.fieldNames())


def stream_job_pages_into(spark: SparkSession, landing: str, table: str, work_dir: str,
                          files_per_batch: int | None = None, loaded_at=None, open_days: int = OPEN_DAYS) -> DataFrame:
    """Load job pages into the adverts table as they land; the result equals one load of all pages.

    One stream parses the pages into a table, a second one follows their
    sequences and writes the offers that count, a third one chooses each run's
    first offer of an advert and merges the advert found there into its load
    date.  The date's adverts from before its first page are
    kept aside: they come back where all offers of one are taken back or break
    a constraint.  The latter are listed in ``quarantine``.
    """
    ensure_table(spark, table, JOB_LISTINGS, ["load_date"])

    def parse(batch: DataFrame, number: int) -> None:
        write_partition(page_offers(batch).withColumn("batch", F.lit(number)), f"{work_dir}/pages", "batch", "run_date")

    def keep(batch: DataFrame, number: int) -> None:
        write_partition(batch.withColumn("batch", F.lit(number)), f"{work_dir}/offers", "batch")

    pages = landed_stream(spark, landing, JOB_PAGES, files_per_batch)
    run_available(pages.writeStream.foreachBatch(parse), f"{work_dir}/pages-checkpoint")
    found = offers_before_stop(landed_stream(spark, f"{work_dir}/pages", PAGE_IDS), open_days)
    run_available(found.writeStream.outputMode("update").foreachBatch(keep), f"{work_dir}/checkpoint")
    chosen = chosen_offers(landed_stream(spark, f"{work_dir}/offers", T._parse_datatype_string(OFFERS)), open_days)
    run_available(chosen.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: _merge_chosen(batch, table, work_dir, loaded_at)), f"{work_dir}/chosen-checkpoint")
    return spark.read.schema(JOB_LISTINGS).parquet(table)


def _merge_chosen(batch: DataFrame, table: str, work_dir: str, loaded_at) -> None:
    """Bring the adverts table up to date with the chosen offers of a batch (run_date, job_id, place)."""
    spark = batch.sparkSession
    changed = written(batch.withColumnRenamed("run_date", "load_date"), "chosen")
    dates = [r.load_date for r in changed.select("load_date").distinct().collect()]  # one row per run date
    if not dates:
        return
    _keep_aside(spark, dates, table, work_dir)
    pages = spark.read.schema(PARSED_PAGES).parquet(f"{work_dir}/pages").where(F.col("run_date").isin(dates))
    flat = adverts_at(changed.withColumnRenamed("load_date", "run_date"), pages).select("run_date", *feeds.advert_columns())
    typed = feeds.typed_adverts(flat, loaded_at)
    jobs = written(typed.withColumn("violations", constraint_violations(typed, JOB_NOT_NULL, JOB_LENGTH_LIMITS)), "adverts")
    valid, rejected = jobs.where("size(violations) = 0").drop("violations"), jobs.where("size(violations) > 0")

    def others(path: str, schema) -> DataFrame:
        """The rows of these dates that the batch says nothing about."""
        rows = read_parquet_table(spark, path, schema)
        rows = spark.createDataFrame([], schema) if rows is None else rows
        return rows.where(F.col("load_date").isin(dates)).join(changed, ["job_id", "load_date"], "left_anti")

    back = changed.join(valid, ["job_id", "load_date"], "left_anti").select("job_id", "load_date")
    before = spark.read.schema(JOB_LISTINGS).parquet(f"{work_dir}/before").join(back, ["job_id", "load_date"], "left_semi")
    merged = others(table, JOB_LISTINGS).unionByName(valid).unionByName(before.select(valid.columns))
    # Spark moves the new files in when all rows are read, so the table may be read and replaced in one go.
    write_partition(merged.hint("rebalance", "load_date"), table, "load_date")
    schema = "job_id string, violations array<string>, load_date date"
    bad = others(f"{work_dir}/quarantine", T._parse_datatype_string(schema)).unionByName(
        rejected.select("job_id", "load_date", "violations"))
    write_partition(bad.hint("rebalance", "load_date"), f"{work_dir}/quarantine", "load_date")


def _keep_aside(spark: SparkSession, dates: list, table: str, work_dir: str) -> None:
    """Copy the adverts of load dates that no page was merged into yet."""
    known = read_parquet_table(spark, f"{work_dir}/dates", T._parse_datatype_string("load_date date"))
    new = [d for d in dates if known is None or known.where(F.col("load_date") == d).isEmpty()]
    ensure_table(spark, f"{work_dir}/before", JOB_LISTINGS, ["load_date"])
    write_partition(spark.read.schema(JOB_LISTINGS).parquet(table).where(F.col("load_date").isin(new)),
                    f"{work_dir}/before", "load_date")
    spark.createDataFrame([(d,) for d in new], "load_date date").write.mode("append").parquet(f"{work_dir}/dates")


def stream_layoff_notices_into(spark: SparkSession, landing: str, base: DataFrame, work_dir: str,
                               files_per_batch: int | None = None, loaded_at=None) -> DataFrame:
    """The layoff table ``base`` with all notices landed so far merged in, NULL-safe, the last one winning."""
    notices = stream_parts(landed_stream(spark, landing, WARN_NOTICES, files_per_batch), lambda b: b, work_dir)
    return upsert(base.select(WARN_EVENTS.fieldNames()), layoff_batch(notices, loaded_at), LAYOFF_KEY, null_safe=True)


def stream_weekly_category_counts_into(spark: SparkSession, landing: str, work_dir: str,
                                       files_per_batch: int | None = None) -> DataFrame:
    """Adverts per category in weekly windows of extraction time that start on Mondays."""
    def reduce(b: DataFrame) -> DataFrame:
        week = F.date_trunc("week", "extracted_at").cast("timestamp_ntz")
        return b.where("extracted_at is not null").groupBy("category", week.alias("window_start"), "job_id").agg(
            F.count(F.lit(1)).alias("rows"), F.count("salary_avg").alias("salaried"))

    parts = stream_parts(landed_stream(spark, landing, JOB_LISTINGS, files_per_batch), reduce, work_dir)
    return parts.groupBy("category", "window_start").agg(
        F.sum("rows").alias("adverts"), F.count_distinct("job_id").alias("distinct_adverts"),
        F.sum("salaried").alias("salaried"))


def stream_weekly_layoffs_by_state_into(spark: SparkSession, landing: str, work_dir: str,
                                        files_per_batch: int | None = None) -> DataFrame:
    """Notices and workers per (state, week of effective date)."""
    def reduce(b: DataFrame) -> DataFrame:
        typed = feeds.transform_layoff_notices_df(b).where("state is not null and effective_date is not null")
        return typed.groupBy("state", week_start(F.col("effective_date")).alias("week_start")).agg(
            F.count(F.lit(1)).alias("notices"), F.sum("number_of_workers").alias("workers"))

    parts = stream_parts(landed_stream(spark, landing, WARN_NOTICES, files_per_batch), reduce, work_dir)
    return parts.groupBy("state", "week_start").agg(F.sum("notices").alias("notices"), F.sum("workers").alias("workers"))


def stream_first_seen_adverts_into(spark: SparkSession, landing: str, work_dir: str,
                                   files_per_batch: int | None = None) -> DataFrame:
    """Each advert once, with the values of its earliest listing, however the stream is split or ordered."""
    def reduce(b: DataFrame) -> DataFrame:
        rows = b.select("job_id", F.col("load_date").alias("first_load_date"), "job_title", "company", "category",
                        "state", "salary_avg")
        return keep_first(rows, ["job_id"], ["first_load_date"])

    parts = stream_parts(landed_stream(spark, landing, JOB_LISTINGS, files_per_batch), reduce, work_dir)
    return keep_first(parts, ["job_id"], ["first_load_date"])

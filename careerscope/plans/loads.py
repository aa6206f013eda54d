"""Loads: landed feeds merged into the warehouse tables, checked before publishing.

Each load follows the same shape:

1. create the target table if absent (declared schema);
2. build the batch from the landed input (``plans.feeds``);
3. merge it with the target by the business key (``operators.merge``);
4. write the merged rows to a staging folder of this attempt, counting them
   during the write, and run the checks on that copy;
5. only then replace the partitions that the staging copy has.

Overwriting a path that the same plan reads destroys it, hence the staging
copy.  Each attempt has folders of its own, so a batch that was stopped can
be loaded again.  A failed check raises ``CheckFailed`` before
step 5, leaving the target as it was, and so does a stop within step 5.  Only
the partitions that a batch touches are read and rewritten: load dates of the
adverts table, and buckets of the key (``sources.buckets``) of the others.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careerscope.functions.text import nullify_na_tokens, nullify_string_columns
from careerscope.operators.dedupe import keep_last
from careerscope.operators.merge import upsert
from careerscope.operators.quality import (
    CheckFailed, not_null_failures, require_rows, split_by_constraints, unique_failures, write_observed,
)
from careerscope.plans import feeds, reports
from careerscope.sources.buckets import BUCKET, merge_touched, with_bucket
from careerscope.sources.schemas import (
    EMPLOYMENT_PROJECTIONS, INSTITUTION_KEY, INSTITUTIONS, JOB_KEY, JOB_LENGTH_LIMITS, JOB_LISTINGS,
    JOB_NOT_NULL, LAYOFF_KEY, PROJECTION_CSV_FIELDS, PROJECTION_KEY, WARN_CSV_FIELDS, WARN_EVENTS,
)
from careerscope.sources.tables import Tables, read_csv_feeds, read_parquet_table
from careerscope.sources.workspace import new_run_dir, written
from careerscope.sources.writers import (
    create_catalog_table, ensure_table, publish, write_csv_export, write_json_lines,
)


@dataclass
class LoadResult:
    """What a load did: rows staged, reports and where its side outputs went."""

    table: DataFrame
    staged_rows: int = 0
    reports: dict = field(default_factory=dict)
    outputs: dict = field(default_factory=dict)
    skipped: list = field(default_factory=list)


EXTRACT_KEYS = "job_id string, run_date date"


def _attempt(work_dir: str) -> str:
    """A folder of its own for one attempt at a load."""
    return f"{work_dir}/attempt-{uuid.uuid4().hex[:12]}"


def _stamp(loaded_at):
    if loaded_at is None:
        return F.localtimestamp()
    return F.lit(loaded_at).cast("timestamp_ntz")


def _stage_and_check(spark: SparkSession, merged: DataFrame, schema, staging: str, stage: str,
                     partition_by=(), not_null=(), unique=None) -> tuple[DataFrame, int]:
    """Write ``merged`` to a staging folder, then check the staged copy."""
    def write(d):
        w = d.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(staging)
    columns = [*schema.fieldNames(), *(c for c in partition_by if c not in schema.fieldNames())]
    n = write_observed(merged.select(columns).hint("rebalance", *partition_by), write, stage)
    require_rows(n, f"{stage} staging copy")
    staged = spark.read.schema(schema).parquet(staging)
    if not_null:
        bad = {c: v for c, v in not_null_failures(staged, not_null).items() if v}
        if bad:
            raise CheckFailed(f"{stage}: NULLs in {bad}")
    if unique:
        dup = unique_failures(staged, unique).first()["failures"]
        if dup:
            raise CheckFailed(f"{stage}: {dup} repeated keys {tuple(unique)}")
    return staged, n


def _merge_by_key(spark: SparkSession, batch: DataFrame, schema, key, table_path: str, work_dir: str, stage: str,
                  null_safe: bool = False, not_null=()) -> LoadResult:
    """Merge a batch into a table in buckets of its key: stage, check and publish the touched buckets."""
    # Written once: the buckets it touches and the merge must see the same rows.
    batch.write.mode("errorifexists").parquet(f"{work_dir}/batch")
    batch = spark.read.schema(batch.schema).parquet(f"{work_dir}/batch")
    merged = merge_touched(spark, table_path, schema, batch, key, null_safe)
    _, n = _stage_and_check(spark, merged, schema, f"{work_dir}/staging", stage, [BUCKET], not_null)
    publish(spark.read.schema(schema).parquet(f"{work_dir}/staging"), table_path, [BUCKET])
    return LoadResult(read_parquet_table(spark, table_path, schema), n, outputs={"staging": f"{work_dir}/staging"})


# --- adverts -----------------------------------------------------------------------------

def load_jobs_into(spark: SparkSession, job_pages: DataFrame, table_path: str, work_dir: str,
                   loaded_at=None) -> LoadResult:
    """Landed job pages -> cleaned batch -> merged into the adverts table by (job_id, load_date).

    Pages without a valid advert leave the table as it is.
    """
    work_dir = _attempt(work_dir)
    target = ensure_table(spark, table_path, JOB_LISTINGS, ["load_date"])
    extracted = feeds.extract_job_adverts_df(job_pages)
    write_json_lines(extracted, f"{work_dir}/extract", ["run_date"])
    manifest = feeds.job_extract_manifest_df(spark.read.schema(EXTRACT_KEYS).json(f"{work_dir}/extract"))
    write_json_lines(manifest, f"{work_dir}/extract_manifest")

    # The cleaned batch feeds three outputs; it is written once (which also
    # cuts its lineage) instead of being recomputed, entity decoding included.
    feeds.advert_batch(extracted, loaded_at).write.mode("errorifexists").parquet(f"{work_dir}/batch")
    batch = spark.read.schema(JOB_LISTINGS).parquet(f"{work_dir}/batch")
    write_csv_export(batch, f"{work_dir}/export_csv")
    valid, rejected = split_by_constraints(batch, JOB_NOT_NULL, JOB_LENGTH_LIMITS)
    rejected.select("job_id", "load_date", "violations").write.mode("overwrite").parquet(f"{work_dir}/quarantine")

    outputs = {name: f"{work_dir}/{name}" for name in ("extract", "export_csv", "quarantine")}
    if valid.isEmpty():
        return LoadResult(target, outputs=outputs)
    touched = valid.select("load_date").distinct()
    # Only the touched partitions are read (the semi join on the partition
    # column lets Spark prune the others) and rewritten.
    current = target.join(touched, "load_date", "left_semi")
    merged = upsert(current, valid, JOB_KEY)
    staged, n = _stage_and_check(spark, merged, JOB_LISTINGS, f"{work_dir}/staging", "adverts",
                                 ["load_date"], JOB_NOT_NULL, JOB_KEY)
    publish(staged, table_path, ["load_date"])
    table = spark.read.schema(JOB_LISTINGS).parquet(table_path)
    dates = [r.load_date for r in touched.collect()]  # one row per run date
    stats = {str(d): reports.job_load_stats_df(table, d).first().asDict() for d in dates}
    return LoadResult(table, n, {"load_stats": stats}, outputs | {"staging": f"{work_dir}/staging"})


# --- institutions ---------------------------------------------------------------------------

def load_institutions_into(spark: SparkSession, institution_pages: DataFrame, table_path: str, work_dir: str,
                           loaded_at=None) -> LoadResult:
    """Each pull merged by institution id in pull order; an empty pull fails and changes nothing.

    Applying the pulls in order equals one merge of each id's row from the
    latest pull containing it, which is what is computed.
    """
    # Written once, so that the pages are parsed once for the counts and the merge.
    extracted = written(feeds.extract_institutions_df(institution_pages), "institution_records")
    per_pull = extracted.groupBy("pull_date").count()
    pulls = institution_pages.select("pull_date").distinct().join(per_pull, "pull_date", "left")
    skipped = [str(r.pull_date) for r in pulls.where(F.coalesce("count", F.lit(0)) == 0).collect()]
    result = merge_institutions(spark, extracted, table_path, work_dir, loaded_at)
    table = result.table
    result.reports = {"range_profile": reports.institution_range_profile_df(table).first().asDict(),
                      "null_profile": reports.institution_null_profile_df(table).first().asDict()}
    result.skipped = skipped
    return result


def merge_institutions(spark: SparkSession, extracted: DataFrame, table_path: str, work_dir: str,
                       loaded_at=None) -> LoadResult:
    """Merge extracted institution records by id, each id's row from its latest pull."""
    work_dir = _attempt(work_dir)
    ensure_table(spark, table_path, INSTITUTIONS)
    require_rows(extracted.limit(1).count(), "institution pulls")
    latest = keep_last(extracted, ["institution_id"], ["pull_date", "page", "pos"])
    batch = latest.select(*[c for c in INSTITUTIONS.fieldNames() if c != "load_timestamp"],
                          _stamp(loaded_at).alias("load_timestamp"))
    return _merge_by_key(spark, batch, INSTITUTIONS, INSTITUTION_KEY, table_path, work_dir, "institutions",
                         not_null=["institution_id"])


# --- layoffs -----------------------------------------------------------------------------------

def layoff_batch(warn_notices: DataFrame, loaded_at=None, by=()) -> DataFrame:
    """Typed notices, the last per (company, effective_date, state) by landing order, NULLs grouped.

    With ``by`` (source_file) there is such a row per file, and the column stays.
    """
    typed = feeds.transform_layoff_notices_df(warn_notices)
    last = keep_last(typed, [*by, *LAYOFF_KEY], ["landed_at", "source_file", "line_number"])
    return last.select(*by, *[c for c in WARN_EVENTS.fieldNames() if c != "load_timestamp"],
                       _stamp(loaded_at).alias("load_timestamp"))


def load_layoffs_into(spark: SparkSession, warn_notices: DataFrame, table_path: str, work_dir: str,
                      loaded_at=None, null_safe: bool = False, in_turn: bool = False) -> LoadResult:
    """Merge layoff notices by (company, effective_date, state); ``in_turn`` as if file by file, in order of source_file.

    With ``null_safe=False`` a key with a NULL part never matches, so such a
    notice is added again on every run; ``null_safe=True`` makes a replay a
    no-op.
    """
    work_dir = _attempt(work_dir)
    ensure_table(spark, table_path, WARN_EVENTS)
    require_rows(warn_notices.limit(1).count(), "layoff notices")
    batch = (last_in_turn(layoff_batch(warn_notices, loaded_at, ["source_file"]), LAYOFF_KEY) if in_turn
             else layoff_batch(warn_notices, loaded_at))
    result = _merge_by_key(spark, batch, WARN_EVENTS, LAYOFF_KEY, table_path, work_dir, "layoffs", null_safe)
    result.reports = {"layoff_stats": reports.layoff_stats_df(result.table).first().asDict()}
    return result


# --- projections ----------------------------------------------------------------------------------

def projection_batch(projection_rows: DataFrame, loaded_at=None, by=()) -> DataFrame:
    """Exploded job-title rows, NA tokens NULL, one per (occupation_code, job_title): the last by line.

    With ``by`` (source_file) there is such a row per file, and the column stays.
    """
    ex = feeds.explode_job_titles_df(projection_rows)
    text = [c for c in ex.columns if c not in ("source_file", "line_number", "title_pos")]
    ex = nullify_string_columns(ex, nullify_na_tokens, text)
    last = keep_last(ex, [*by, *PROJECTION_KEY], ["line_number", "source_file", "title_pos"])
    return last.select(*by, *[c for c in EMPLOYMENT_PROJECTIONS.fieldNames() if c != "load_timestamp"],
                       _stamp(loaded_at).alias("load_timestamp"))


def load_projections_into(spark: SparkSession, projection_rows: DataFrame, table_path: str, work_dir: str,
                          loaded_at=None, in_turn: bool = False) -> LoadResult:
    """Merge a projections release by (occupation_code, job_title); titles dropped from it stay.

    ``in_turn`` merges as if file by file, in order of source_file.
    """
    work_dir = _attempt(work_dir)
    ensure_table(spark, table_path, EMPLOYMENT_PROJECTIONS)
    require_rows(projection_rows.limit(1).count(), "projection rows")
    write_csv_export(feeds.explode_job_titles_df(projection_rows), f"{work_dir}/export_csv")
    batch = (last_in_turn(projection_batch(projection_rows, loaded_at, ["source_file"]), PROJECTION_KEY) if in_turn
             else projection_batch(projection_rows, loaded_at))
    result = _merge_by_key(spark, batch, EMPLOYMENT_PROJECTIONS, PROJECTION_KEY, table_path, work_dir, "projections")
    result.reports = {"wage_stats": reports.wage_stats_df(result.table).first().asDict()}
    result.outputs["export_csv"] = f"{work_dir}/export_csv"
    return result


# --- landed CSV files ---------------------------------------------------------------------------------

@dataclass(frozen=True)
class CsvFeed:
    """How a feed's CSV files are read, reduced to a batch and merged."""

    columns: tuple[str, ...]
    schema: T.StructType
    key: tuple[str, ...]
    batch: Callable[[DataFrame], DataFrame]
    load: Callable[..., LoadResult]


CSV_FEEDS = {
    "layoffs": CsvFeed(WARN_CSV_FIELDS, WARN_EVENTS, LAYOFF_KEY, layoff_batch, load_layoffs_into),
    "projections": CsvFeed(PROJECTION_CSV_FIELDS, EMPLOYMENT_PROJECTIONS, PROJECTION_KEY, projection_batch,
                           load_projections_into),
}
FILE_REPORT = "feed string, source_file string, rows_read bigint, batch_rows bigint, rows_added bigint, rows_replaced bigint"


def _has_null(key) -> Column:
    return F.greatest(*[F.col(k).isNull() for k in key])


def last_in_turn(batches: DataFrame, key) -> DataFrame:
    """What merging the batches of each source_file in order leaves of them: the last row of a key.

    A key with a NULL part never matches, so every file's row of it stays.
    """
    own = batches.withColumn("own_file", F.when(_has_null(key), F.col("source_file")))
    return keep_last(own, ["own_file", *key], ["source_file"]).drop("own_file", "source_file")


def load_csv_file_into(spark: SparkSession, feed: str, path: str, table_path: str, work_dir: str) -> dict[str, int]:
    """Merge one CSV file of ``feed`` into its table; count what was read, added and replaced."""
    report = load_csv_files_into(spark, [(feed, path, path)], {feed: table_path}, work_dir)
    return report.drop("feed", "source_file").first().asDict()


def load_csv_files_into(spark: SparkSession, files: list[tuple[str, str, str]], warehouse: dict[str, str],
                        work_dir: str) -> DataFrame:
    """Load (feed, name, path) files into the tables of ``warehouse``; one row per file.

    Tables and counts are those of loading one file after the other, but each
    feed's files are read and merged together, so the number of files does not
    count.  A batch row is new if its key has a NULL part or is not in the
    table yet.  Fields may hold line breaks.  A missing or empty file or a
    missing header raises before the feed's table is touched.
    """
    rows = []
    for feed in dict.fromkeys(f for f, _, _ in files):
        named = [(name, path) for f, name, path in files if f == feed]
        counts = _load_feed_files(spark, feed, [path for _, path in named], warehouse[feed], work_dir)
        rows += [(feed, name, *c) for (name, _), c in zip(named, counts, strict=True)]
    return spark.createDataFrame(rows, FILE_REPORT)


def _load_feed_files(spark: SparkSession, feed: str, paths: list[str], table_path: str, work_dir: str) -> list[tuple]:
    """Merge the files of one feed; (rows_read, batch_rows, rows_added, rows_replaced) per file, in order."""
    f, work_dir = CSV_FEEDS[feed], _attempt(work_dir)
    landed = read_csv_feeds(spark, paths, list(f.columns))
    # Written once: the counts and the merge must see the same records.
    landed.select(*f.columns, F.format_string("%010d", "turn").alias("source_file"), F.col("position").alias("line_number"),
                  F.lit(None).cast("timestamp_ntz").alias("landed_at")).write.parquet(f"{work_dir}/landed")
    landed = spark.read.parquet(f"{work_dir}/landed")
    read = {int(r.source_file): r["count"] for r in landed.groupBy("source_file").count().collect()}  # one row per file
    for n, path in enumerate(paths):
        require_rows(read.get(n, 0), path)
    target = ensure_table(spark, table_path, f.schema)
    keys = f.batch(landed, by=["source_file"]).select("source_file", *f.key)
    stored = target.select(*f.key, F.lit(True).alias("stored")).distinct()
    before = F.min("source_file").over(Window.partitionBy(*f.key)) < F.col("source_file")
    known = ~_has_null(f.key) & (F.col("stored").isNotNull() | before)
    counted = keys.join(stored, list(f.key), "left").select("source_file", known.alias("known")).groupBy("source_file").agg(
        F.count("*").alias("batch_rows"), F.count_if("known").alias("replaced")).collect()  # one row per file
    batches = {int(r.source_file): (r.batch_rows, r.replaced) for r in counted}
    f.load(spark, landed, table_path, work_dir, in_turn=True)
    return [(read[n], rows, rows - replaced, replaced)
            for n in range(len(paths)) for rows, replaced in [batches.get(n, (0, 0))]]


# --- runners: restore the folder's table into a fresh location, then load -------------------------

TABLE_KEYS = {"institutions": INSTITUTION_KEY, "warn_events": LAYOFF_KEY, "employment_projections": PROJECTION_KEY}


def restore(df: DataFrame, schema, path: str, partition_by=(), key=()) -> None:
    """Copy a table to a fresh location, by partition columns or in buckets of ``key``; large ones are spread over tasks."""
    df = df.select(schema.fieldNames())
    if key:
        df, partition_by = with_bucket(df, key), [BUCKET]
    df.hint("rebalance", *partition_by).write.mode("errorifexists").partitionBy(*partition_by).parquet(path)


def _restore(spark: SparkSession, folder: str, name: str, schema, path: str) -> None:
    restore(getattr(Tables(spark, folder), name), schema, path, key=TABLE_KEYS[name])


def restore_touched_adverts(adverts: DataFrame, job_pages: DataFrame, path: str) -> DataFrame:
    """Copy the load dates that ``job_pages`` will change to a fresh location; return the adverts of all others."""
    dates = [r.run_date for r in job_pages.select("run_date").distinct().collect()]  # one row per run date
    touched = F.coalesce(F.col("load_date").isin(dates), F.lit(False))
    restore(adverts.where(touched), JOB_LISTINGS, path, ["load_date"])
    return adverts.where(~touched).select(JOB_LISTINGS.fieldNames())


def load_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """The adverts table after loading all job pages; only the load dates of the pages are copied and rewritten."""
    run, t = new_run_dir(spark, "load_jobs"), Tables(spark, folder)
    others = restore_touched_adverts(t.job_listings, t.job_pages, f"{run}/job_listings")
    return load_jobs_into(spark, t.job_pages, f"{run}/job_listings", run).table.unionByName(others)


def load_institutions(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "load_institutions")
    _restore(spark, folder, "institutions", INSTITUTIONS, f"{run}/institutions")
    return load_institutions_into(spark, Tables(spark, folder).institution_pages, f"{run}/institutions", run).table


def load_layoffs(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "load_layoffs")
    _restore(spark, folder, "warn_events", WARN_EVENTS, f"{run}/warn_events")
    return load_layoffs_into(spark, Tables(spark, folder).warn_notices, f"{run}/warn_events", run).table


def upsert_layoffs_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "upsert_layoffs_null_safe")
    _restore(spark, folder, "warn_events", WARN_EVENTS, f"{run}/warn_events")
    return load_layoffs_into(spark, Tables(spark, folder).warn_notices, f"{run}/warn_events", run,
                             null_safe=True).table


def load_projections(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "load_projections")
    _restore(spark, folder, "employment_projections", EMPLOYMENT_PROJECTIONS, f"{run}/employment_projections")
    return load_projections_into(spark, Tables(spark, folder).projection_rows,
                                 f"{run}/employment_projections", run).table


RAW_TABLES = {"job_listings": JOB_LISTINGS, "institutions": INSTITUTIONS, "warn_events": WARN_EVENTS,
              "employment_projections": EMPLOYMENT_PROJECTIONS}


def publish_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the raw tables in the catalog's current database and describe their columns as read back.

    A table is created if absent and its rows are replaced, so a second run
    gives the same tables.
    """
    run, database, found = new_run_dir(spark, "raw_tables"), spark.catalog.currentDatabase(), None
    for name, schema in RAW_TABLES.items():
        table = f"{database}.{name}"
        create_catalog_table(spark, table, schema, f"{run}/{name}")
        getattr(Tables(spark, folder), name).select(schema.fieldNames()).write.insertInto(table, overwrite=True)
        part = describe_columns(spark.table(table), name)
        found = part if found is None else found.unionByName(part)
    return found


def describe_columns(table: DataFrame, name: str) -> DataFrame:
    """One row per column: its type, comment, and the table's rows in all and with a value there; one scan."""
    columns = [F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.lit(f.metadata.get("comment", "")).alias("description"),
                        F.count("*").alias("total_rows"), F.count(F.col(f.name)).alias("filled_rows"))
               for f in table.schema.fields]
    return table.agg(F.array(*columns).alias("c")).select(F.inline("c"))


def job_extract_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the extract as JSON Lines partitioned by run date, and its per-date advert count."""
    run = new_run_dir(spark, "job_extract")
    extracted = feeds.extract_job_adverts_df(Tables(spark, folder).job_pages)
    write_json_lines(extracted, f"{run}/extract", ["run_date"])
    landed = spark.read.schema(EXTRACT_KEYS).json(f"{run}/extract")
    manifest = feeds.job_extract_manifest_df(landed)
    write_json_lines(manifest, f"{run}/manifest")
    return spark.read.schema("run_date date, total_jobs_extracted bigint").json(f"{run}/manifest")


def quarantine_job_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned adverts that break the adverts table's declared constraints, with the reasons."""
    batch = feeds.transform_job_adverts_df(Tables(spark, folder).job_pages)
    _, rejected = split_by_constraints(batch, JOB_NOT_NULL, JOB_LENGTH_LIMITS)
    return rejected.select("job_id", "load_date", "violations")



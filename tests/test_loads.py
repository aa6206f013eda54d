"""Merges, loads and history: small made-up batches and properties over the tables."""

import datetime as dt
import json
import os
import tempfile

import pytest
from careerscope.operators.quality import CheckFailed
from careerscope.plans import feeds, loads
from careerscope.sources.schemas import INSTITUTION_PAGES, JOB_LENGTH_LIMITS, JOB_NOT_NULL
from careerscope.operators.quality import split_by_constraints


def test_load_jobs_merges_by_key_and_quarantines(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    out = loads.load_jobs(spark, folder)
    assert out.groupBy("job_id", "load_date").count().where("count > 1").count() == 0
    batch = feeds.transform_job_adverts(spark, folder)
    valid, rejected = split_by_constraints(batch, JOB_NOT_NULL, JOB_LENGTH_LIMITS)
    old = spark.read.parquet(os.path.join(folder, "job_listings.parquet"))
    kept = old.join(valid.select("job_id", "load_date"), ["job_id", "load_date"], "left_anti")
    assert out.count() == kept.count() + valid.count()
    assert out.join(rejected.select("job_id", "load_date"), ["job_id", "load_date"], "left_semi").join(
        valid.select("job_id", "load_date"), ["job_id", "load_date"], "left_anti").count() == \
        old.join(rejected.select("job_id", "load_date"), ["job_id", "load_date"], "left_semi").count()


def test_failed_check_leaves_target_unchanged(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="careerscope-test-", dir="/tmp")
    table = f"{work}/warn_events"
    spark.read.parquet(os.path.join(folder, "warn_events.parquet")).write.parquet(table)
    before = spark.read.parquet(table).count()
    empty = spark.read.parquet(os.path.join(folder, "warn_notices.parquet")).limit(0)
    with pytest.raises(CheckFailed):
        loads.load_layoffs_into(spark, empty, table, f"{work}/run")
    assert spark.read.parquet(table).count() == before


def test_null_safe_layoff_replay_is_a_no_op(spark, data_root):
    folder = os.path.join(data_root, "odd")
    work = tempfile.mkdtemp(prefix="careerscope-test-", dir="/tmp")
    table = f"{work}/warn_events"
    spark.read.parquet(os.path.join(folder, "warn_events.parquet")).write.parquet(table)
    notices = spark.read.parquet(os.path.join(folder, "warn_notices.parquet"))
    ts = dt.datetime(2026, 1, 1)
    first = loads.load_layoffs_into(spark, notices, table, f"{work}/a", loaded_at=ts, null_safe=True).table
    rows1 = sorted(map(str, first.collect()))
    second = loads.load_layoffs_into(spark, notices, table, f"{work}/b", loaded_at=ts, null_safe=True).table
    assert sorted(map(str, second.collect())) == rows1


def test_raw_tables_are_published_once_and_described(spark, sf0001):
    first = loads.publish_raw_tables(spark, sf0001).collect()
    assert sorted(first) == sorted(loads.publish_raw_tables(spark, sf0001).collect())
    found = {(r.table_name, r.column_name): r for r in first}
    assert len(found) == sum(len(s) for s in loads.RAW_TABLES.values())
    jobs = spark.read.parquet(f"{sf0001}/job_listings.parquet")
    stamp, pay = found["job_listings", "extracted_at"], found["job_listings", "salary_avg"]
    assert stamp.data_type == "timestamp_ntz" and pay.description and found["job_listings", "job_id"].description
    assert (pay.total_rows, pay.filled_rows) == (jobs.count(), jobs.where("salary_avg is not null").count())


def _pages(spark, pulls):
    """One page per pull date with (id, earnings) records; made up for the test."""
    rows = []
    for n, (day, records) in enumerate(pulls.items()):
        found = [{"id": i, "school.name": f"s{i}", "latest.earnings.10_yrs_after_entry.median": e} for i, e in records]
        rows.append((n, dt.date.fromisoformat(day), "q", 0, 200, dt.datetime(2025, 1, 1), json.dumps({"results": found})))
    return spark.createDataFrame(rows, INSTITUTION_PAGES)

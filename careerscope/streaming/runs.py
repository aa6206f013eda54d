"""The streaming and incremental jobs over the tables of one folder, streamed from where they lie.

Tables that a job changes are copied to a fresh warehouse first, so the folder stays as it is.  Of the adverts
only the load dates that job pages landed for are copied; the others are read where they lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careerscope.plans.loads import TABLE_KEYS, restore, restore_touched_adverts
from careerscope.sources.schemas import JOB_PAGES
from careerscope.sources.tables import Tables
from careerscope.sources.workspace import new_run_dir
from careerscope.streaming import increments, jobs

FIRST_SEEN_ADVERTS_SQL = """
SELECT job_id, load_date AS first_load_date, job_title, company, category, state, salary_avg
FROM job_listings QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY load_date) = 1
"""

WEEKLY_CATEGORY_COUNTS_SQL = """
SELECT category, CAST(date_trunc('week', extracted_at) AS TIMESTAMP) AS window_start, count(*) AS adverts,
       count(DISTINCT job_id) AS distinct_adverts, count(salary_avg) AS salaried
FROM job_listings WHERE extracted_at IS NOT NULL GROUP BY ALL
"""


def _copy_adverts(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Copy the adverts that landed job pages may change; return the others."""
    pages = spark.read.schema(JOB_PAGES).parquet(f"{folder}/job_pages*")
    return restore_touched_adverts(Tables(spark, folder).job_listings, pages, f"{path}/job_listings")


def _warehouse(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Copy the tables that the loads change; return the adverts that stay where they are."""
    for name, key in TABLE_KEYS.items():
        restore(getattr(Tables(spark, folder), name), increments.TABLES[name], f"{path}/{name}", key=key)
    return _copy_adverts(spark, folder, path)


def stream_job_pages_to_listings(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "stream_job_pages")
    others = _copy_adverts(spark, folder, run)
    out = jobs.stream_job_pages_into(spark, f"{folder}/job_pages*", f"{run}/job_listings", f"{run}/work")
    return out.unionByName(others).select("job_id", "load_date", "job_title", "company", "salary_avg", "posting_date", "state", "category")


def stream_layoff_notices(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "stream_layoffs")
    return jobs.stream_layoff_notices_into(spark, f"{folder}/warn_notices*", Tables(spark, folder).warn_events,
                                           run).drop("load_timestamp")


def stream_weekly_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.stream_weekly_category_counts_into(spark, f"{folder}/job_listings*", new_run_dir(spark, "weekly_adverts"))


def stream_weekly_layoffs_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.stream_weekly_layoffs_by_state_into(spark, f"{folder}/warn_notices*", new_run_dir(spark, "weekly_layoffs"))


def stream_first_seen_adverts(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.stream_first_seen_adverts_into(spark, f"{folder}/job_listings*", new_run_dir(spark, "first_seen"))


def load_landed_increments(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "landed_increments")
    others = _warehouse(spark, folder, f"{run}/warehouse")
    return increments.load_landed_increments_into(spark, folder, f"{run}/warehouse", f"{run}/work", other_adverts=others)


def nightly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "nightly_refresh")
    others = _warehouse(spark, folder, f"{run}/warehouse")
    return increments.nightly_refresh_into(spark, folder, f"{run}/warehouse", folder, f"{run}/work", other_adverts=others)

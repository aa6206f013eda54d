"""Reports from what is stored per load date, instead of from the adverts themselves.

The adverts table grows by a day a day.  Each load date is summed up once, into
a partition of its own; a date that is loaded again replaces its partition.
Counts and sums add up over any period, and so do the sketches of distinct
values (HyperLogLog) and of salaries (KLL), whose size does not depend on the
number of adverts.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careerscope.plans import models
from careerscope.plans.loads import load_jobs_into, restore
from careerscope.sources.schemas import JOB_LISTINGS
from careerscope.sources.tables import Tables
from careerscope.sources.workspace import new_run_dir
from careerscope.sources.writers import publish

DISTINCT_LG_K = 12  # standard error 1.6 %
QUANTILE_K = 400    # rank error under 1 %


def store_demand(job_listings: DataFrame, path: str) -> None:
    """Sum up the load dates in ``job_listings`` per category, replacing these dates in the table at ``path``."""
    publish(job_listings.groupBy("load_date", "category").agg(
        F.count("*").alias("job_count"), F.count("salary_avg").alias("jobs_with_salary"),
        F.sum("salary_avg").alias("salary_sum"), F.min("salary_min").alias("min_salary"),
        F.max("salary_max").alias("max_salary"), F.hll_sketch_agg("job_id", F.lit(DISTINCT_LG_K)).alias("adverts"),
        F.hll_sketch_agg("company", F.lit(DISTINCT_LG_K)).alias("companies"),
        F.kll_sketch_agg_double("salary_avg", F.lit(QUANTILE_K)).alias("salaries")), path, ["load_date"])


def demand_by_period(stored: DataFrame) -> DataFrame:
    """Demand and pay per category and week (from Monday), month and the whole time, from the table of :func:`store_demand`.

    Counts, means and limits are exact; an advert listed on several days counts
    on each.  ``adverts_estimate`` and ``companies_estimate`` count distinct
    ones, ``median_salary`` is a salary near the middle.
    """
    day = F.col("load_date")
    periods = [("week", F.date_trunc("week", day).cast("date")), ("month", F.trunc(day, "month")),
               ("all", stored.select(F.min("load_date")).scalar())]
    period = F.explode(F.array(*[F.struct(F.lit(n).alias("period"), c.alias("period_start")) for n, c in periods]))
    rows = stored.select("*", period.alias("p")).groupBy("category", "p.period", "p.period_start").agg(
        F.sum("job_count").alias("job_count"), F.sum("jobs_with_salary").alias("jobs_with_salary"),
        F.sum("salary_sum").alias("salary_sum"), F.min("min_salary").alias("min_salary"),
        F.max("max_salary").alias("max_salary"), F.hll_union_agg("adverts").alias("adverts"),
        F.hll_union_agg("companies").alias("companies"),
        F.kll_merge_agg_double(F.when(F.col("jobs_with_salary") > 0, F.col("salaries"))).alias("salaries"))
    paid = F.col("jobs_with_salary") > 0
    return rows.select(
        "category", "period", "period_start", "job_count", "jobs_with_salary",
        F.when(paid, F.col("salary_sum") / F.col("jobs_with_salary")).alias("avg_salary"),
        F.when(paid, F.kll_sketch_get_quantile_double("salaries", F.lit(0.5))).alias("median_salary"),
        "min_salary", "max_salary", F.hll_sketch_estimate("adverts").alias("adverts_estimate"),
        F.hll_sketch_estimate("companies").alias("companies_estimate"))


def period_market_report(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly, monthly and all-time demand of the adverts in ``folder``."""
    path = new_run_dir(spark, "demand_by_date")
    store_demand(Tables(spark, folder).job_listings, path)
    return demand_by_period(spark.read.parquet(path))


# --- the mart, kept current ----------------------------------------------------------------

def store_group_sums(job_listings: DataFrame, category_groups: DataFrame, path: str) -> None:
    """Postings and pay per occupation group of the load dates in ``job_listings``, replacing these dates at ``path``."""
    jobs = models.stage_jobs_df(job_listings, category_groups)
    publish(jobs.groupBy("load_date", models.GROUP).agg(
        F.count("*").alias("postings"), F.sum("salary_avg").alias("salary_sum"),
        F.count("salary_avg").alias("salaried")), path, ["load_date"])


def maintained_mart(tables: Tables, sums: DataFrame) -> DataFrame:
    """The return-on-tuition mart with its adverts taken from stored sums."""
    jobs = sums.groupBy(models.GROUP).agg(
        F.sum("postings").alias("job_postings"),
        F.try_divide(F.sum("salary_sum").cast("double"), F.sum("salaried")).alias("avg_job_salary"))
    return models.roi_outlook_of_groups(tables.institutions, jobs, tables.warn_events, tables.employment_projections,
                                        tables.industry_groups, tables.title_groups)


def apply_daily_run(spark: SparkSession, job_pages: DataFrame, dates: Sequence[date], tables: Tables,
                    warehouse: str) -> DataFrame:
    """Load the pages of some run dates into the adverts table of ``warehouse`` and bring its mart up to date.

    Only adverts of these dates are read: what they counted for before goes
    with their old sums.  Applying a run again changes nothing.
    """
    listings = load_jobs_into(spark, job_pages, f"{warehouse}/job_listings", f"{warehouse}/work").table
    store_group_sums(listings.where(F.col("load_date").isin(list(dates))), tables.category_groups, f"{warehouse}/group_sums")
    mart = maintained_mart(tables, spark.read.parquet(f"{warehouse}/group_sums"))
    return models.write_mart(spark, mart, f"{warehouse}/mart")


def maintain_roi_outlook_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The mart after each daily run in the pages of ``folder`` was applied to it, oldest first."""
    run, t = new_run_dir(spark, "maintained_mart"), Tables(spark, folder)
    dates = [r.run_date for r in t.job_pages.select("run_date").distinct().orderBy("run_date").collect()]  # one row per run
    store_group_sums(t.job_listings, t.category_groups, f"{run}/group_sums")
    restore(t.job_listings.where(F.col("load_date").isin(dates)), JOB_LISTINGS, f"{run}/job_listings", ["load_date"])
    mart = models.write_mart(spark, maintained_mart(t, spark.read.parquet(f"{run}/group_sums")), f"{run}/mart")
    for day in dates:
        mart = apply_daily_run(spark, t.job_pages.where(F.col("run_date") == day), [day], t, run)
    return mart

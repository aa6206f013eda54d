"""Approximate reports for groups too large for exact answers, in bounded memory.

* quartiles: ``percentile_approx`` (a mergeable quantile sketch per group);
* distinct counts: HyperLogLog++ (``approx_count_distinct``);
* heavy hitters: ``approx_top_k`` (a mergeable frequent-items sketch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careerscope.sources.tables import Tables


def approx_salary_quartiles_by_category_df(jobs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles whose rank error is at most job_count / accuracy."""
    q = F.percentile_approx("salary_avg", [0.25, 0.5, 0.75], accuracy).alias("q")
    g = jobs.where(F.col("category").isNotNull() & F.col("salary_avg").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("job_count"), q)
    return g.select("category", "job_count", F.col("q")[0].alias("q1_salary"),
                    F.col("q")[1].alias("median_salary"), F.col("q")[2].alias("q3_salary"))


def approx_distinct_companies_by_state_df(jobs: DataFrame, rsd: float = 0.01) -> DataFrame:
    return jobs.where(F.col("state").isNotNull()).groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("company", rsd).alias("companies_estimate"),
        F.approx_count_distinct("job_id", rsd).alias("adverts_estimate"),
    )


def heavy_hitters(df: DataFrame, column: str, min_share: float, tracked: int = 10_000) -> DataFrame:
    """Items holding at least ``min_share`` of rows, with their estimated share.

    The sketch overcounts an item by at most about 3.5 / ``tracked`` of the
    rows, so every true heavy hitter is found and none far below.
    """
    top = F.expr(f"approx_top_k(`{column}`, {int(2 / min_share)}, {tracked}) FILTER (WHERE `{column}` IS NOT NULL)")
    found = df.agg(F.count("*").alias("n"), top.alias("top")).select("n", F.explode("top").alias("t"))
    return found.select(F.col("t.item").alias(column), (F.col("t.count") / F.col("n")).alias("share_estimate")).where(
        F.col("share_estimate") >= min_share)


def approx_top_employers_df(jobs: DataFrame, min_share: float = 0.01) -> DataFrame:
    return heavy_hitters(jobs, "company", min_share)


def approx_salary_quartiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return approx_salary_quartiles_by_category_df(Tables(spark, folder).job_listings)


def approx_distinct_companies_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_companies_by_state_df(Tables(spark, folder).job_listings)


def approx_top_employers(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_employers_df(Tables(spark, folder).job_listings)

"""Declared data tests over the staged models and the mart.

Each test is counted by one aggregate per model (all of a model's not-null
tests share one scan), and the results are returned as rows
``(model, column_name, test, failures)``.  ``enforce`` fails a run when any
test has failures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careerscope.operators.quality import CheckFailed, accepted_values_failures, unique_failures
from careerscope.plans import models
from careerscope.sources.tables import Tables

NOT_NULL = {
    "staged_institutions": ["institution_id", "state"],
    "staged_jobs": ["job_id", "state", "occupation_group"],
    "staged_layoffs": ["state", "occupation_group", "number_of_workers"],
    "staged_projections": ["occupation_title", "occupation_group"],
    "staged_lookups": ["raw_value", "occupation_group"],
    "roi_outlook_mart": ["institution_id", "institution_state", "occupation_group"],
}
LOOKUP_TYPES = ("CATEGORY", "INDUSTRY", "OCCUPATION_TITLE")


def _not_null_rows(model: str, df: DataFrame, cols) -> DataFrame:
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {stack}) AS (column_name, failures)").select(
        F.lit(model).alias("model"), "column_name", F.lit("not_null").alias("test"), "failures")


def run_model_tests_df(inst, jobs, warn, proj, cat, ind, titles, mart: DataFrame | None = None) -> DataFrame:
    """Failures per declared test; of ``mart`` as published, or as it would be built now."""
    if mart is None:
        mart = models.roi_outlook_mart_df(inst, jobs, warn, proj, cat, ind, titles)
    staged = {
        "staged_institutions": models.stage_institutions_df(inst),
        "staged_jobs": models.stage_jobs_df(jobs, cat),
        "staged_layoffs": models.stage_layoffs_df(warn, ind),
        "staged_projections": models.stage_projections_df(proj, titles),
        "staged_lookups": models.stage_lookups_df(cat, ind, titles),
        "roi_outlook_mart": mart,
    }
    parts = [_not_null_rows(m, staged[m], cols) for m, cols in NOT_NULL.items()]
    parts.append(unique_failures(staged["staged_jobs"], ["job_id"]).select(
        F.lit("staged_jobs").alias("model"), F.lit("job_id").alias("column_name"),
        F.lit("unique").alias("test"), "failures"))
    parts.append(accepted_values_failures(staged["staged_lookups"], "lookup_type", LOOKUP_TYPES).select(
        F.lit("staged_lookups").alias("model"), F.lit("lookup_type").alias("column_name"),
        F.lit("accepted_values").alias("test"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model", "column_name", "test", F.col("failures").cast("bigint"))


def enforce(results: DataFrame) -> DataFrame:
    """Fail when any test has failures; return the results otherwise."""
    bad = results.where(F.col("failures") > 0).collect()  # at most one row per declared test
    if bad:
        raise CheckFailed("data tests failed: " + ", ".join(
            f"{r.model}.{r.column_name} {r.test} ({r.failures})" for r in bad))
    return results


def run_model_tests(spark: SparkSession, folder: str) -> DataFrame:
    """The 17 test results over the current tables (a report; ``enforce`` fails a run on them)."""
    t = Tables(spark, folder)
    return run_model_tests_df(t.institutions, t.job_listings, t.warn_events, t.employment_projections,
                              t.category_groups, t.industry_groups, t.title_groups)

"""Reports over the warehouse tables: demand, pay, hiring, layoffs, institutions.

All are hash aggregates with partial (map-side) and final phases.  Distinct
counts are exact (Spark expands them so a hot key is spread over its distinct
values before the shuffle), and percentiles are exact continuous
(interpolated) percentiles: ``percentile`` keeps a value -> count map per
group, so its memory grows with the distinct values of a group, not its rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from careerscope.functions.dates import month_start
from careerscope.functions.numbers import safe_ratio, to_float
from careerscope.functions.text import normalize_name
from careerscope.operators.dedupe import keep_first
from careerscope.operators.unbeaten import unbeaten
from careerscope.plans import models as _m
from careerscope.plans.models import GROUP, stage_institutions_df, stage_jobs_df, stage_layoffs_df
from careerscope.sources.tables import Tables


def _pct(c: str, p: float) -> Column:
    return F.percentile(F.col(c), F.lit(p))


# --- adverts ----------------------------------------------------------------------

def skill_demand_index_df(jobs: DataFrame) -> DataFrame:
    """Per (category, load_date): postings, employers, salary mean, median and range."""
    return jobs.where(F.col("category").isNotNull()).groupBy("category", "load_date").agg(
        F.count(F.lit(1)).alias("job_count"),
        F.count_distinct("company").alias("company_count"),
        F.avg("salary_avg").alias("avg_salary"),
        _pct("salary_avg", 0.5).alias("median_salary"),
        F.min("salary_min").alias("min_salary"),
        F.max("salary_max").alias("max_salary"),
        F.count("salary_avg").alias("jobs_with_salary"),
    )


def salary_trends_df(jobs: DataFrame) -> DataFrame:
    """Per (category, posting_date) over all load dates: count, mean and quartiles."""
    q = F.percentile(F.col("salary_avg"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q")
    out = jobs.where(F.col("salary_avg").isNotNull() & F.col("posting_date").isNotNull()).groupBy(
        "category", "posting_date").agg(F.count(F.lit(1)).alias("job_count"), F.avg("salary_avg").alias("avg_salary"), q)
    return out.select("category", "posting_date", "job_count", "avg_salary",
                      F.col("q")[0].alias("q1_salary"), F.col("q")[1].alias("median_salary"),
                      F.col("q")[2].alias("q3_salary"))


def job_market_by_location_df(jobs: DataFrame) -> DataFrame:
    return jobs.where(F.col("state").isNotNull()).groupBy("state", "city", "load_date").agg(
        F.count(F.lit(1)).alias("job_count"),
        F.count_distinct("category").alias("category_count"),
        F.count_distinct("company").alias("company_count"),
        F.avg("salary_avg").alias("avg_salary"),
    )


def company_hiring_trends_df(jobs: DataFrame) -> DataFrame:
    return jobs.where(F.col("company").isNotNull()).groupBy("company", "load_date").agg(
        F.count(F.lit(1)).alias("active_positions"),
        F.count_distinct("category").alias("categories_hiring"),
        F.avg("salary_avg").alias("avg_offered_salary"),
        F.count_distinct("state").alias("locations_count"),
    )


def job_load_stats_df(jobs: DataFrame, run_date) -> DataFrame:
    """Statistics of one load date; the partition filter prunes the other dates."""
    d = _dt.date.fromisoformat(run_date) if isinstance(run_date, str) else run_date
    return jobs.where(F.col("load_date") == F.lit(d)).agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("job_id").alias("unique_jobs"),
        F.count_distinct("company").alias("unique_companies"),
        F.count_distinct("category").alias("unique_categories"),
        F.min("posting_date").alias("earliest_posting"),
        F.max("posting_date").alias("latest_posting"),
        F.avg("salary_min").alias("avg_min_salary"),
        F.avg("salary_max").alias("avg_max_salary"),
        F.count("salary_min").alias("jobs_with_salary"),
    )


def advert_listing_spans_df(jobs: DataFrame) -> DataFrame:
    """Per advert: first and last load date, days listed and runs of consecutive days.

    One aggregate per job_id; the set of its load dates is bounded by the
    number of load dates, and a run starts at every date whose previous day is
    not in the set.
    """
    g = jobs.groupBy("job_id").agg(
        F.min("load_date").alias("first_load_date"),
        F.max("load_date").alias("last_load_date"),
        F.collect_set("load_date").alias("__dates"),
        F.min("posting_date").alias("first_posting_date"),
        F.count_distinct("job_title").alias("distinct_titles"),
    )
    starts = F.filter(F.col("__dates"), lambda d: ~F.array_contains(F.col("__dates"), F.date_sub(d, 1)))
    return g.select(
        "job_id", "first_load_date", "last_load_date",
        F.size("__dates").cast("bigint").alias("days_listed"),
        F.size(starts).cast("bigint").alias("listing_runs"),
        "first_posting_date", "distinct_titles",
    )


def daily_advert_churn_df(jobs: DataFrame) -> DataFrame:
    """Per load date: adverts active, new, returning, continuing and dropped.

    Each advert's previous and next listing dates come from a window over its
    own dates (at most one row per load date); the calendar of load dates,
    one row per date, supplies the previous and next load date of the table.
    """
    seen = jobs.select("job_id", "load_date").distinct()
    # The calendar has one row per distinct load date, so a single-partition
    # window over it is small.
    cal = seen.select("load_date").distinct()
    wcal = Window.orderBy("load_date")
    cal = cal.select("load_date", F.lag("load_date").over(wcal).alias("prev_date"),
                     F.lead("load_date").over(wcal).alias("next_date"))
    w = Window.partitionBy("job_id").orderBy("load_date")
    rows = seen.select("job_id", "load_date", F.lag("load_date").over(w).alias("seen_before"),
                       F.lead("load_date").over(w).alias("seen_after")).join(cal, "load_date")
    per_day = rows.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("seen_before").isNull()).alias("new_adverts"),
        F.count_if(F.col("seen_before").isNotNull() & (F.col("seen_before") != F.col("prev_date"))).alias("returning"),
        F.count_if(F.col("seen_before") == F.col("prev_date")).alias("continuing"),
    )
    dropped = rows.where(F.col("next_date").isNotNull() & (
        F.col("seen_after").isNull() | (F.col("seen_after") != F.col("next_date")))).groupBy(
        F.col("next_date").alias("load_date")).agg(F.count(F.lit(1)).alias("dropped"))
    out = per_day.join(dropped, "load_date", "left")
    return out.select("load_date", "active", "new_adverts", "returning", "continuing",
                      F.coalesce(F.col("dropped"), F.lit(0)).cast("bigint").alias("dropped"))


def posting_lag_by_category_df(jobs: DataFrame) -> DataFrame:
    """Days from posting to first load, per category, from each advert's first listing."""
    first = keep_first(jobs.select("job_id", "load_date", "posting_date", "category"), ["job_id"], ["load_date"])
    lag = first.where(F.col("posting_date").isNotNull()).select(
        "category", F.datediff("load_date", "posting_date").alias("lag"))
    return lag.groupBy("category").agg(
        F.count(F.lit(1)).alias("adverts"),
        F.avg("lag").alias("avg_lag_days"),
        _pct("lag", 0.5).alias("median_lag_days"),
        _pct("lag", 0.9).alias("p90_lag_days"),
    )


def salary_by_state_and_group_df(stg_jobs: DataFrame) -> DataFrame:
    q = F.percentile(F.col("salary_avg"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q")
    out = stg_jobs.where(F.col("state").isNotNull()).groupBy("state", GROUP).agg(
        F.count(F.lit(1)).alias("job_postings"), F.count("salary_avg").alias("salaried"),
        F.avg("salary_avg").alias("avg_salary"), q)
    return out.select("state", GROUP, "job_postings", "salaried", "avg_salary",
                      F.col("q")[0].alias("q1_salary"), F.col("q")[1].alias("median_salary"),
                      F.col("q")[2].alias("q3_salary"))


# --- layoffs ------------------------------------------------------------------------

def layoff_stats_df(warn: DataFrame) -> DataFrame:
    return warn.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("state").alias("unique_states"),
        F.count_distinct("company").alias("unique_companies"),
        F.count_distinct("industry").alias("unique_industries"),
        F.sum("number_of_workers").alias("total_workers_affected"),
        F.min("effective_date").alias("earliest_date"),
        F.max("effective_date").alias("latest_date"),
    )


def layoffs_by_group_month_df(stg_layoffs: DataFrame) -> DataFrame:
    return stg_layoffs.where(F.col("effective_date").isNotNull()).groupBy(
        GROUP, month_start(F.col("effective_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("notices"), F.sum("number_of_workers").alias("workers"))


def layoff_posting_pressure_by_month_df(jobs: DataFrame, warn: DataFrame) -> DataFrame:
    lay = warn.where(F.col("state").isNotNull() & F.col("effective_date").isNotNull()).groupBy(
        "state", month_start(F.col("effective_date")).alias("month")).agg(
        F.sum("number_of_workers").alias("workers_laid_off"))
    ads = jobs.where(F.col("state").isNotNull()).groupBy(
        "state", month_start(F.col("load_date")).alias("month")).agg(
        F.count_distinct("job_id").alias("active_adverts"))
    out = lay.join(ads, ["state", "month"], "full")
    active = F.coalesce(F.col("active_adverts"), F.lit(0)).cast("bigint")
    return out.select("state", "month", "workers_laid_off", active.alias("active_adverts"),
                      safe_ratio(F.col("workers_laid_off"), active).alias("ratio"))


def companies_hiring_while_laying_off_df(jobs: DataFrame, warn: DataFrame) -> DataFrame:
    """Employers on both sides, matched on the trimmed, collapsed, case-folded name."""
    j = jobs.select(normalize_name(F.col("company")).alias("company_key"), "job_id", "load_date").where(
        F.col("company_key").isNotNull()).groupBy("company_key").agg(
        F.count_distinct("job_id").alias("adverts"), F.count(F.lit(1)).alias("advert_rows"),
        F.min("load_date").alias("first_load_date"), F.max("load_date").alias("last_load_date"))
    w = warn.select(normalize_name(F.col("company")).alias("company_key"), "number_of_workers",
                    "effective_date").where(F.col("company_key").isNotNull()).groupBy("company_key").agg(
        F.count(F.lit(1)).alias("notices"), F.sum("number_of_workers").alias("workers_laid_off"),
        F.max("effective_date").alias("last_effective_date"))
    return j.join(w, "company_key", "inner")


# --- projections -------------------------------------------------------------------

def wage_stats_df(projections: DataFrame) -> DataFrame:
    wage = F.col("median_annual_wage_2024")
    p = projections.where(wage.isNotNull() & (wage != "") & (wage != "N/A"))
    w = to_float(wage)
    return p.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("occupation_code").alias("unique_occupations"),
        F.count_distinct("job_title").alias("unique_job_titles"),
        F.min(w).alias("min_wage"), F.max(w).alias("max_wage"), F.avg(w).alias("avg_wage"),
    )


# --- institutions -------------------------------------------------------------------

def institution_range_profile_df(inst: DataFrame) -> DataFrame:
    aggs = []
    for col, name in (("tuition_in_state", "tuition"), ("earnings_10yrs", "earnings"), ("median_debt", "debt")):
        aggs += [F.min(col).alias(f"min_{name}"), F.max(col).alias(f"max_{name}"), F.avg(col).alias(f"avg_{name}")]
    return inst.agg(*aggs)


def institution_null_profile_df(inst: DataFrame) -> DataFrame:
    return inst.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("institution_id").isNull()).alias("null_ids"),
        F.count_if(F.col("institution_name").isNull()).alias("null_names"),
        F.count_if(F.col("state").isNull()).alias("null_states"),
    )


def institution_value_by_state_df(inst: DataFrame) -> DataFrame:
    return stage_institutions_df(inst).groupBy("state").agg(
        F.count(F.lit(1)).alias("institutions"),
        _pct("roi_in_state", 0.5).alias("median_roi_in_state"),
        _pct("debt_to_earnings_ratio", 0.5).alias("median_debt_to_earnings"),
        _pct("value_index", 0.5).alias("median_value_index"),
    )


def top_institutions_by_roi_df(inst: DataFrame, k: int = 10) -> DataFrame:
    """The k institutions with the highest in-state return in each staged state.

    A repeated id keeps its first row; the rank filter lets Spark insert a
    per-partition group limit before the shuffle, so a large state sends at
    most k rows per task.
    """
    s = stage_institutions_df(inst).where(F.col("roi_in_state").isNotNull() & F.col("state").isNotNull())
    s = s.select("state", "institution_id", "institution_name", "roi_in_state")
    order = [F.col("roi_in_state").desc(), F.col("institution_id").asc(), F.col("institution_name").asc()]
    once = keep_first(
        s.withColumn("__o", F.struct(-F.col("roi_in_state"), F.col("institution_name"))),
        ["state", "institution_id"], ["__o"]).drop("__o")
    w = Window.partitionBy("state").orderBy(*order)
    ranked = once.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("state", F.col("rank").cast("int"), "institution_id", "institution_name", "roi_in_state")


def institution_value_frontier_df(inst: DataFrame) -> DataFrame:
    """Colleges that no other one beats on price, debt, earnings and completion together."""
    lower, higher = ["avg_net_price", "median_debt"], ["earnings_10yrs", "completion_rate"]
    known = [F.nanvl(F.col(c), F.lit(None)).isNotNull() for c in lower + higher]
    rated = inst.select("institution_id", "institution_name", "state", *lower, *higher).where(
        known[0] & known[1] & known[2] & known[3] & (F.col("earnings_10yrs") > 0))
    return unbeaten(rated, lower, higher)


def state_labour_market_summary_df(jobs: DataFrame, warn: DataFrame, inst: DataFrame) -> DataFrame:
    j = jobs.where(F.col("state").isNotNull()).groupBy("state").agg(
        F.count(F.lit(1)).alias("job_postings"), F.count_distinct("job_id").alias("distinct_adverts"),
        F.avg("salary_avg").alias("avg_salary"))
    w = warn.where(F.col("state").isNotNull()).groupBy("state").agg(
        F.sum("number_of_workers").alias("employees_laid_off"))
    roi_col = F.when((F.col("tuition_in_state") > 0) & F.col("earnings_10yrs").isNotNull(),
                     F.col("earnings_10yrs") - F.col("tuition_in_state"))
    i = inst.where(F.col("state").isNotNull()).groupBy("state").agg(
        F.count(F.lit(1)).alias("institution_count"), F.avg(roi_col).alias("avg_roi_in_state"))
    out = j.join(w, "state", "full").join(i, "state", "full")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "state", F.coalesce("job_postings", zero).alias("job_postings"),
        F.coalesce("distinct_adverts", zero).alias("distinct_adverts"), "avg_salary",
        "employees_laid_off", F.coalesce("institution_count", zero).alias("institution_count"),
        "avg_roi_in_state",
    )


# --- runners ---------------------------------------------------------------------------

REPORT_DATE = "2025-11-29"


def skill_demand_index(spark: SparkSession, folder: str) -> DataFrame:
    return skill_demand_index_df(Tables(spark, folder).job_listings)


def salary_trends(spark: SparkSession, folder: str) -> DataFrame:
    return salary_trends_df(Tables(spark, folder).job_listings)


def job_market_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return job_market_by_location_df(Tables(spark, folder).job_listings)


def company_hiring_trends(spark: SparkSession, folder: str) -> DataFrame:
    return company_hiring_trends_df(Tables(spark, folder).job_listings)


def job_load_stats(spark: SparkSession, folder: str, run_date: str = REPORT_DATE) -> DataFrame:
    return job_load_stats_df(Tables(spark, folder).job_listings, run_date)


def advert_listing_spans(spark: SparkSession, folder: str) -> DataFrame:
    return advert_listing_spans_df(Tables(spark, folder).job_listings)


def daily_advert_churn(spark: SparkSession, folder: str) -> DataFrame:
    return daily_advert_churn_df(Tables(spark, folder).job_listings)


def posting_lag_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return posting_lag_by_category_df(Tables(spark, folder).job_listings)


def salary_by_state_and_group(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return salary_by_state_and_group_df(stage_jobs_df(t.job_listings, t.category_groups))


def layoff_stats(spark: SparkSession, folder: str) -> DataFrame:
    return layoff_stats_df(Tables(spark, folder).warn_events)


def layoffs_by_group_month(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return layoffs_by_group_month_df(stage_layoffs_df(t.warn_events, t.industry_groups))


def layoff_posting_pressure_by_month(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return layoff_posting_pressure_by_month_df(t.job_listings, t.warn_events)


def companies_hiring_while_laying_off(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return companies_hiring_while_laying_off_df(t.job_listings, t.warn_events)


def wage_stats(spark: SparkSession, folder: str) -> DataFrame:
    return wage_stats_df(Tables(spark, folder).employment_projections)


def institution_range_profile(spark: SparkSession, folder: str) -> DataFrame:
    return institution_range_profile_df(Tables(spark, folder).institutions)


def institution_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return institution_null_profile_df(Tables(spark, folder).institutions)


def institution_value_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return institution_value_by_state_df(Tables(spark, folder).institutions)


def top_institutions_by_roi(spark: SparkSession, folder: str) -> DataFrame:
    return top_institutions_by_roi_df(Tables(spark, folder).institutions)


def state_labour_market_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return state_labour_market_summary_df(t.job_listings, t.warn_events, t.institutions)


# --- reference SQL (DuckDB dialect) used by the tests ------------------------------------

SKILL_DEMAND_INDEX_SQL = """
SELECT category, load_date, count(*) AS job_count, count(DISTINCT company) AS company_count,
       avg(salary_avg) AS avg_salary, quantile_cont(salary_avg, 0.5) AS median_salary,
       min(salary_min) AS min_salary, max(salary_max) AS max_salary, count(salary_avg) AS jobs_with_salary
FROM job_listings WHERE category IS NOT NULL GROUP BY category, load_date
"""

SALARY_TRENDS_SQL = """
SELECT category, posting_date, count(*) AS job_count, avg(salary_avg) AS avg_salary,
       quantile_cont(salary_avg, 0.25) AS q1_salary, quantile_cont(salary_avg, 0.5) AS median_salary,
       quantile_cont(salary_avg, 0.75) AS q3_salary
FROM job_listings WHERE salary_avg IS NOT NULL AND posting_date IS NOT NULL GROUP BY category, posting_date
"""

JOB_MARKET_BY_LOCATION_SQL = """
SELECT state, city, load_date, count(*) AS job_count, count(DISTINCT category) AS category_count,
       count(DISTINCT company) AS company_count, avg(salary_avg) AS avg_salary
FROM job_listings WHERE state IS NOT NULL GROUP BY state, city, load_date
"""

COMPANY_HIRING_TRENDS_SQL = """
SELECT company, load_date, count(*) AS active_positions, count(DISTINCT category) AS categories_hiring,
       avg(salary_avg) AS avg_offered_salary, count(DISTINCT state) AS locations_count
FROM job_listings WHERE company IS NOT NULL GROUP BY company, load_date
"""

JOB_LOAD_STATS_SQL = f"""
SELECT count(*) AS total_records, count(DISTINCT job_id) AS unique_jobs,
       count(DISTINCT company) AS unique_companies, count(DISTINCT category) AS unique_categories,
       min(posting_date) AS earliest_posting, max(posting_date) AS latest_posting,
       avg(salary_min) AS avg_min_salary, avg(salary_max) AS avg_max_salary,
       count(salary_min) AS jobs_with_salary
FROM job_listings WHERE load_date = DATE '{REPORT_DATE}'
"""

ADVERT_LISTING_SPANS_SQL = """
WITH d AS (SELECT DISTINCT job_id, load_date FROM job_listings),
runs AS (SELECT job_id, count(*) AS listing_runs FROM d
         WHERE NOT EXISTS (SELECT 1 FROM d d2 WHERE d2.job_id = d.job_id AND d2.load_date = d.load_date - 1)
         GROUP BY job_id)
SELECT j.job_id, min(load_date) AS first_load_date, max(load_date) AS last_load_date,
       count(DISTINCT load_date) AS days_listed, any_value(r.listing_runs) AS listing_runs,
       min(posting_date) AS first_posting_date, count(DISTINCT job_title) AS distinct_titles
FROM job_listings j JOIN runs r USING (job_id) GROUP BY j.job_id
"""

DAILY_ADVERT_CHURN_SQL = """
WITH s AS (SELECT DISTINCT job_id, load_date FROM job_listings),
cal AS (SELECT load_date, lag(load_date) OVER (ORDER BY load_date) AS prev_date
        FROM (SELECT DISTINCT load_date FROM s)),
x AS (SELECT c.load_date, c.prev_date, s.job_id,
             EXISTS (SELECT 1 FROM s e WHERE e.job_id = s.job_id AND e.load_date < c.load_date) AS earlier,
             EXISTS (SELECT 1 FROM s p WHERE p.job_id = s.job_id AND p.load_date = c.prev_date) AS on_prev
      FROM cal c JOIN s USING (load_date)),
dropped AS (SELECT c.load_date, count(p.job_id) AS dropped FROM cal c
            LEFT JOIN s p ON p.load_date = c.prev_date
             AND NOT EXISTS (SELECT 1 FROM s t WHERE t.job_id = p.job_id AND t.load_date = c.load_date)
            GROUP BY c.load_date)
SELECT x.load_date, count(*) AS active, count(*) FILTER (WHERE NOT earlier) AS new_adverts,
       count(*) FILTER (WHERE earlier AND NOT on_prev) AS returning,
       count(*) FILTER (WHERE on_prev) AS continuing, any_value(d.dropped) AS dropped
FROM x JOIN dropped d USING (load_date) GROUP BY x.load_date
"""

POSTING_LAG_BY_CATEGORY_SQL = """
WITH f AS (SELECT * FROM job_listings QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY load_date) = 1),
l AS (SELECT category, CAST(load_date - posting_date AS BIGINT) AS lag FROM f WHERE posting_date IS NOT NULL)
SELECT category, count(*) AS adverts, avg(lag) AS avg_lag_days, quantile_cont(lag, 0.5) AS median_lag_days,
       quantile_cont(lag, 0.9) AS p90_lag_days
FROM l GROUP BY category
"""

LAYOFF_STATS_SQL = """
SELECT count(*) AS total_records, count(DISTINCT state) AS unique_states,
       count(DISTINCT company) AS unique_companies, count(DISTINCT industry) AS unique_industries,
       CAST(sum(number_of_workers) AS BIGINT) AS total_workers_affected,
       min(effective_date) AS earliest_date, max(effective_date) AS latest_date
FROM warn_events
"""

LAYOFF_POSTING_PRESSURE_BY_MONTH_SQL = """
WITH l AS (SELECT state, CAST(date_trunc('month', effective_date) AS DATE) AS month,
                  CAST(sum(number_of_workers) AS BIGINT) AS workers_laid_off
           FROM warn_events WHERE state IS NOT NULL AND effective_date IS NOT NULL GROUP BY ALL),
a AS (SELECT state, CAST(date_trunc('month', load_date) AS DATE) AS month, count(DISTINCT job_id) AS active_adverts
      FROM job_listings WHERE state IS NOT NULL GROUP BY ALL)
SELECT coalesce(l.state, a.state) AS state, coalesce(l.month, a.month) AS month, l.workers_laid_off,
       coalesce(a.active_adverts, 0) AS active_adverts,
       CASE WHEN a.active_adverts > 0 THEN l.workers_laid_off / a.active_adverts END AS ratio
FROM l FULL JOIN a ON l.state = a.state AND l.month = a.month
"""

_NORM = "nullif(lower(regexp_replace(trim(regexp_replace(company, '\\s+', ' ', 'g')), '\\s+', ' ', 'g')), '')"

COMPANIES_HIRING_WHILE_LAYING_OFF_SQL = f"""
WITH j AS (SELECT {_NORM} AS company_key, count(DISTINCT job_id) AS adverts, count(*) AS advert_rows,
                  min(load_date) AS first_load_date, max(load_date) AS last_load_date
           FROM job_listings WHERE {_NORM} IS NOT NULL GROUP BY 1),
w AS (SELECT {_NORM} AS company_key, count(*) AS notices,
             CAST(sum(number_of_workers) AS BIGINT) AS workers_laid_off, max(effective_date) AS last_effective_date
      FROM warn_events WHERE {_NORM} IS NOT NULL GROUP BY 1)
SELECT * FROM j JOIN w USING (company_key)
"""

WAGE_STATS_SQL = """
WITH p AS (SELECT *, CASE WHEN regexp_full_match(replace(median_annual_wage_2024, ',', ''),
                                '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN CAST(replace(median_annual_wage_2024, ',', '') AS DOUBLE) END AS w
           FROM employment_projections
           WHERE median_annual_wage_2024 IS NOT NULL AND median_annual_wage_2024 NOT IN ('', 'N/A'))
SELECT count(*) AS total_records, count(DISTINCT occupation_code) AS unique_occupations,
       count(DISTINCT job_title) AS unique_job_titles, min(w) AS min_wage, max(w) AS max_wage, avg(w) AS avg_wage
FROM p
"""

INSTITUTION_RANGE_PROFILE_SQL = """
SELECT min(tuition_in_state) AS min_tuition, max(tuition_in_state) AS max_tuition, avg(tuition_in_state) AS avg_tuition,
       min(earnings_10yrs) AS min_earnings, max(earnings_10yrs) AS max_earnings, avg(earnings_10yrs) AS avg_earnings,
       min(median_debt) AS min_debt, max(median_debt) AS max_debt, avg(median_debt) AS avg_debt
FROM institutions
"""

INSTITUTION_NULL_PROFILE_SQL = """
SELECT count(*) AS total_records, count(*) FILTER (WHERE institution_id IS NULL) AS null_ids,
       count(*) FILTER (WHERE institution_name IS NULL) AS null_names,
       count(*) FILTER (WHERE state IS NULL) AS null_states
FROM institutions
"""

STATE_LABOUR_MARKET_SUMMARY_SQL = """
WITH s AS (SELECT state FROM job_listings UNION SELECT state FROM warn_events UNION SELECT state FROM institutions),
j AS (SELECT state, count(*) n, count(DISTINCT job_id) d, avg(salary_avg) a FROM job_listings GROUP BY state),
w AS (SELECT state, CAST(sum(number_of_workers) AS BIGINT) x FROM warn_events GROUP BY state),
i AS (SELECT state, count(*) c,
             avg(CASE WHEN tuition_in_state > 0 AND earnings_10yrs IS NOT NULL
                      THEN earnings_10yrs - tuition_in_state END) r
      FROM institutions GROUP BY state)
SELECT s.state, coalesce(j.n, 0) AS job_postings, coalesce(j.d, 0) AS distinct_adverts, j.a AS avg_salary,
       w.x AS employees_laid_off, coalesce(i.c, 0) AS institution_count, i.r AS avg_roi_in_state
FROM s LEFT JOIN j USING (state) LEFT JOIN w USING (state) LEFT JOIN i USING (state)
WHERE s.state IS NOT NULL
"""


SALARY_BY_STATE_AND_GROUP_SQL = f"""
SELECT state, occupation_group, count(*) AS job_postings, count(salary_avg) AS salaried,
       avg(salary_avg) AS avg_salary, quantile_cont(salary_avg, 0.25) AS q1_salary,
       quantile_cont(salary_avg, 0.5) AS median_salary, quantile_cont(salary_avg, 0.75) AS q3_salary
FROM ({_m.STAGE_JOBS_SQL}) WHERE state IS NOT NULL GROUP BY state, occupation_group
"""

LAYOFFS_BY_GROUP_MONTH_SQL = f"""
SELECT occupation_group, CAST(date_trunc('month', effective_date) AS DATE) AS month, count(*) AS notices,
       CAST(sum(number_of_workers) AS BIGINT) AS workers
FROM ({_m.STAGE_LAYOFFS_SQL}) WHERE effective_date IS NOT NULL GROUP BY ALL
"""

INSTITUTION_VALUE_BY_STATE_SQL = f"""
SELECT state, count(*) AS institutions, quantile_cont(roi_in_state, 0.5) AS median_roi_in_state,
       quantile_cont(debt_to_earnings_ratio, 0.5) AS median_debt_to_earnings,
       quantile_cont(value_index, 0.5) AS median_value_index
FROM ({_m.STAGE_INSTITUTIONS_SQL}) GROUP BY state
"""

TOP_INSTITUTIONS_BY_ROI_SQL = f"""
WITH s AS (SELECT state, institution_id, institution_name, roi_in_state FROM ({_m.STAGE_INSTITUTIONS_SQL})
           WHERE roi_in_state IS NOT NULL AND state IS NOT NULL),
o AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY state, institution_id
                                                ORDER BY roi_in_state DESC, institution_name) = 1),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY state ORDER BY roi_in_state DESC, institution_id,
                                        institution_name) AS INTEGER) AS rank FROM o)
SELECT state, rank, institution_id, institution_name, roi_in_state FROM r WHERE rank <= 10
"""


def institution_value_frontier(spark: SparkSession, folder: str) -> DataFrame:
    return institution_value_frontier_df(Tables(spark, folder).institutions)


INSTITUTION_VALUE_FRONTIER_SQL = """
WITH c AS (SELECT institution_id, institution_name, state, avg_net_price, median_debt, earnings_10yrs, completion_rate
           FROM institutions
           WHERE NOT isnan(avg_net_price) AND NOT isnan(median_debt) AND NOT isnan(earnings_10yrs)
             AND NOT isnan(completion_rate) AND earnings_10yrs > 0)
SELECT * FROM c WHERE NOT EXISTS (
  SELECT 1 FROM c b
  WHERE b.avg_net_price <= c.avg_net_price AND b.median_debt <= c.median_debt AND b.earnings_10yrs >= c.earnings_10yrs
    AND b.completion_rate >= c.completion_rate
    AND (b.avg_net_price < c.avg_net_price OR b.median_debt < c.median_debt OR b.earnings_10yrs > c.earnings_10yrs
         OR b.completion_rate > c.completion_rate))
"""

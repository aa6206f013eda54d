"""Reports on change over time: pay, hiring around layoffs, how long vacancies last, and what education leads to.

Each first reduces its rows to what the comparison needs (a category's
months, an employer's listing days), so windows and joins run on small
groups however many adverts an employer or category has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from careerscope.functions.dates import month_start
from careerscope.functions.text import normalize_name
from careerscope.operators.dedupe import keep_last
from careerscope.plans.models import GROUP, STAGE_PROJECTIONS_SQL, stage_projections_df
from careerscope.sources.tables import Tables


def salary_growth_by_category_df(jobs: DataFrame) -> DataFrame:
    """Median advertised pay per category and month of posting, against the calendar month before."""
    months = jobs.where("salary_avg is not null and posting_date is not null").groupBy(
        "category", month_start(F.col("posting_date")).alias("month")).agg(
        F.count("*").alias("job_count"), F.median("salary_avg").alias("median_salary"))
    w = Window.partitionBy("category").orderBy("month")
    follows = F.lag("month").over(w) == F.add_months("month", -1)
    out = months.withColumn("previous_median", F.when(follows, F.lag("median_salary").over(w)))
    change = F.col("median_salary") - F.col("previous_median")
    return out.select("*", change.alias("salary_change"),
                      (change / F.nullif("previous_median", F.lit(0.0))).alias("growth"))


def hiring_around_layoffs_df(jobs: DataFrame, warn: DataFrame, days: int = 28) -> DataFrame:
    """Adverts that an employer lists in the ``days`` before and from each of its layoff dates.

    An advert counts once a side, at its last listing there: the one whose
    next listing lies beyond.  So listings can be summed per employer, day
    and next day before they meet the layoff dates.
    """
    listed = jobs.select(normalize_name(F.col("company")).alias("company_key"), "job_id", "load_date").where(
        "company_key is not null and job_id is not null").distinct()
    following = F.lead("load_date").over(Window.partitionBy("company_key", "job_id").orderBy("load_date"))
    listed = listed.withColumn("next_date", following).groupBy("company_key", "load_date", "next_date").agg(
        F.count("*").alias("n"))
    layoffs = warn.select(normalize_name(F.col("company")).alias("company_key"),
                          F.col("effective_date").cast("date").alias("layoff_date"), "number_of_workers").where(
        "company_key is not null and layoff_date is not null").groupBy("company_key", "layoff_date").agg(
        F.count("*").alias("notices"), F.sum("number_of_workers").cast("bigint").alias("workers_laid_off"))
    first, last = F.date_sub("layoff_date", days), F.date_add("layoff_date", days - 1)
    near = layoffs.join(listed, "company_key").where(F.col("load_date").between(first, last))
    before = F.col("load_date") < F.col("layoff_date")
    leaves = F.col("next_date").isNull() | (F.col("next_date") > F.when(before, F.date_sub("layoff_date", 1)).otherwise(last))
    counted = near.groupBy("company_key", "layoff_date", "notices", "workers_laid_off").agg(
        F.sum(F.when(before & leaves, F.col("n")).otherwise(0)).alias("adverts_before"),
        F.sum(F.when(~before & leaves, F.col("n")).otherwise(0)).alias("adverts_after"))
    loads = jobs.agg(F.min("load_date").alias("first_load"), F.max("load_date").alias("last_load"))
    return counted.crossJoin(F.broadcast(loads)).select(  # one-row side
        "company_key", "layoff_date", "notices", "workers_laid_off", "adverts_before", "adverts_after",
        (F.col("adverts_after") - F.col("adverts_before")).alias("advert_change"),
        ((first >= F.col("first_load")) & (last <= F.col("last_load"))).alias("fully_observed"))


def _median(values: Column, size: int) -> Column:
    ordered = F.array_sort(values)
    return (ordered[(size - 1) // 2] + ordered[size // 2]) / 2


def forecast_category_demand_df(jobs: DataFrame, days: int = 14, recent: int = 7, usual: int = 28) -> DataFrame:
    """Adverts expected per category on each of the ``days`` after the last load.

    The forecast lies half way between the medians of the ``recent`` and the
    ``usual`` last load dates: it follows a change of level, and one bulk load
    does not move it.  A load date without a row of the category counts as 0.
    """
    dates = [r.load_date for r in jobs.select("load_date").distinct().orderBy(F.desc("load_date")).limit(usual).collect()]
    if not dates:
        return jobs.sparkSession.createDataFrame([], "category string, forecast_date date, postings_forecast double")
    daily = jobs.groupBy("category").agg(F.array(*[F.count_if(F.col("load_date") == d) for d in dates]).alias("n"))
    last = [_median(F.slice("n", 1, size), size) for size in (min(recent, len(dates)), len(dates))]
    ahead = F.sequence(F.date_add(F.lit(dates[0]), 1), F.date_add(F.lit(dates[0]), days))
    return daily.select("category", F.explode(ahead).alias("forecast_date"),
                        ((last[0] + last[1]) / 2).alias("postings_forecast"))


def degree_requirement_outlook_df(stg_projections: DataFrame) -> DataFrame:
    """Jobs, openings, growth and pay per occupation group and entry education; an occupation counts once."""
    measures = ("occupational_openings_2024_2034_annual_avg", "employment_2024", "employment_2034",
                "median_annual_wage_2024")
    keys = (GROUP, "typical_entry_level_education")
    occupations = stg_projections.groupBy(*keys, "occupation_code").agg(*[F.avg(m).alias(m) for m in measures])
    both = F.col("employment_2024").isNotNull() & F.col("employment_2034").isNotNull()
    paid = F.col("median_annual_wage_2024").isNotNull() & (F.col("employment_2024") > 0)
    out = occupations.groupBy(*keys).agg(
        F.count("*").alias("occupations"), F.sum(measures[0]).alias("annual_openings"),
        F.sum(F.when(both, F.col("employment_2024"))).alias("employment_2024"),
        F.sum(F.when(both, F.col("employment_2034"))).alias("employment_2034"),
        (F.sum(F.when(paid, F.col("median_annual_wage_2024") * F.col("employment_2024")))
         / F.sum(F.when(paid, F.col("employment_2024")))).alias("avg_wage"))
    growth = 100 * (F.col("employment_2034") - F.col("employment_2024")) / F.nullif("employment_2024", F.lit(0.0))
    return out.select(*keys, "occupations", "annual_openings", "employment_2024", "employment_2034",
                      growth.alias("growth_pct"), "avg_wage")


def layoff_waves_by_company_df(warn: DataFrame, days: int = 90) -> DataFrame:
    """Waves of an employer's layoff notices: each at most ``days`` after the one before.

    Of the notices for one company, date and state the one loaded last counts.
    Notices are summed per company and date before they are put in order.
    """
    notices = keep_last(warn.select(
        normalize_name(F.col("company")).alias("company_key"), F.col("effective_date").cast("date").alias("day"), "state",
        "load_timestamp", "number_of_workers").where("company_key is not null and day is not null"),
        ["company_key", "day", "state"], ["load_timestamp", "number_of_workers"])
    daily = notices.groupBy("company_key", "day").agg(
        F.count("*").alias("notices"), F.collect_set("state").alias("states"), F.sum("number_of_workers").alias("workers"))
    order = Window.partitionBy("company_key").orderBy("day")
    starts = F.coalesce(F.datediff("day", F.lag("day").over(order)) > days, F.lit(True))
    waves = daily.withColumn("starts", starts.cast("int")).withColumn("wave", F.sum("starts").over(order))
    return waves.groupBy("company_key", "wave").agg(
        F.min("day").alias("wave_start"), F.max("day").alias("wave_end"), F.sum("notices").alias("notices"),
        F.size(F.array_distinct(F.flatten(F.collect_set("states")))).cast("bigint").alias("states"),
        F.sum("workers").cast("bigint").alias("workers_laid_off")).drop("wave")


def vacancy_survival_by_category_df(jobs: DataFrame) -> DataFrame:
    """Share of a category's vacancies still listed after each number of days (Kaplan-Meier).

    Vacancies listed at the last load are still open: they count as at risk
    for as long as they have been seen, and never as closed.
    """
    spans = jobs.where("job_id is not null").groupBy("job_id").agg(
        F.max_by("category", F.struct("load_date", "category")).alias("category"),
        F.min("load_date").alias("first"), F.max("load_date").alias("last"))
    end = jobs.agg(F.max("load_date").alias("end"))
    counts = spans.crossJoin(F.broadcast(end)).groupBy(  # one-row side
        "category", (F.datediff("last", "first") + 1).alias("days")).agg(
        F.count("*").alias("n"), F.count_if(F.col("last") < F.col("end")).alias("closed"))
    longer = Window.partitionBy("category").orderBy(F.desc("days"))
    counts = counts.withColumn("at_risk", F.sum("n").over(longer)).where("closed > 0")
    share = F.product(1 - F.col("closed") / F.col("at_risk")).over(Window.partitionBy("category").orderBy("days"))
    return counts.select("category", "days", "at_risk", "closed", share.alias("share_listed"))


# --- runners -----------------------------------------------------------------------

def salary_growth_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return salary_growth_by_category_df(Tables(spark, folder).job_listings)


def hiring_around_layoffs(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return hiring_around_layoffs_df(t.job_listings, t.warn_events)


def degree_requirement_outlook(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return degree_requirement_outlook_df(stage_projections_df(t.employment_projections, t.title_groups))


def vacancy_survival_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return vacancy_survival_by_category_df(Tables(spark, folder).job_listings)


# --- the same in SQL, for tests ------------------------------------------------------

SALARY_GROWTH_BY_CATEGORY_SQL = """
WITH m AS (SELECT category, CAST(date_trunc('month', posting_date) AS DATE) AS month, count(*) AS job_count,
                  quantile_cont(salary_avg, 0.5) AS median_salary
           FROM job_listings WHERE salary_avg IS NOT NULL AND posting_date IS NOT NULL GROUP BY 1, 2)
SELECT m.*, p.median_salary AS previous_median, m.median_salary - p.median_salary AS salary_change,
       (m.median_salary - p.median_salary) / nullif(p.median_salary, 0) AS growth
FROM m LEFT JOIN m p ON m.category IS NOT DISTINCT FROM p.category AND p.month = m.month - INTERVAL 1 MONTH
"""

_COMPANY = "nullif(lower(trim(regexp_replace(company, '\\s+', ' ', 'g'))), '')"

HIRING_AROUND_LAYOFFS_SQL = f"""
WITH j AS (SELECT {_COMPANY} AS company_key, job_id, load_date FROM job_listings WHERE job_id IS NOT NULL),
w AS (SELECT {_COMPANY} AS company_key, CAST(effective_date AS DATE) AS layoff_date, count(*) AS notices,
             CAST(sum(number_of_workers) AS BIGINT) AS workers_laid_off
      FROM warn_events WHERE effective_date IS NOT NULL GROUP BY 1, 2),
c AS (SELECT company_key, layoff_date, notices, workers_laid_off,
             count(DISTINCT job_id) FILTER (load_date < layoff_date) AS adverts_before,
             count(DISTINCT job_id) FILTER (load_date >= layoff_date) AS adverts_after
      FROM w JOIN j USING (company_key) WHERE load_date BETWEEN layoff_date - 28 AND layoff_date + 27
      GROUP BY ALL)
SELECT *, adverts_after - adverts_before AS advert_change,
       layoff_date - 28 >= (SELECT min(load_date) FROM job_listings)
       AND layoff_date + 27 <= (SELECT max(load_date) FROM job_listings) AS fully_observed
FROM c
"""

DEGREE_REQUIREMENT_OUTLOOK_SQL = f"""
WITH p AS ({STAGE_PROJECTIONS_SQL}),
o AS (SELECT occupation_group, typical_entry_level_education, occupation_code,
             avg(occupational_openings_2024_2034_annual_avg) AS openings, avg(employment_2024) AS now,
             avg(employment_2034) AS later, avg(median_annual_wage_2024) AS wage
      FROM p GROUP BY ALL),
g AS (SELECT occupation_group, typical_entry_level_education, count(*) AS occupations, sum(openings) AS annual_openings,
             sum(now) FILTER (later IS NOT NULL) AS employment_2024,
             sum(later) FILTER (now IS NOT NULL) AS employment_2034,
             sum(wage * now) FILTER (now > 0) / sum(now) FILTER (now > 0 AND wage IS NOT NULL) AS avg_wage
      FROM o GROUP BY ALL)
SELECT occupation_group, typical_entry_level_education, occupations, annual_openings, employment_2024, employment_2034,
       100 * (employment_2034 - employment_2024) / nullif(employment_2024, 0) AS growth_pct, avg_wage
FROM g
"""

LAYOFF_WAVES_BY_COMPANY_SQL = f"""
WITH w AS (SELECT {_COMPANY} AS company_key, CAST(effective_date AS DATE) AS d, state, number_of_workers, load_timestamp
           FROM warn_events),
n AS (SELECT * FROM w WHERE company_key IS NOT NULL AND d IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY company_key, d, state
                                 ORDER BY load_timestamp DESC, number_of_workers DESC NULLS LAST) = 1),
g AS (SELECT *, coalesce(d - lag(d) OVER (PARTITION BY company_key ORDER BY d, state) > 90, true)::INT AS starts FROM n),
v AS (SELECT *, sum(starts) OVER (PARTITION BY company_key ORDER BY d, state) AS wave FROM g)
SELECT company_key, min(d) AS wave_start, max(d) AS wave_end, count(*) AS notices, count(DISTINCT state) AS states,
       CAST(sum(number_of_workers) AS BIGINT) AS workers_laid_off
FROM v GROUP BY company_key, wave
"""

VACANCY_SURVIVAL_BY_CATEGORY_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY load_date DESC, category DESC NULLS LAST) AS k
           FROM job_listings WHERE job_id IS NOT NULL),
s AS (SELECT job_id, CAST(max(load_date) - min(load_date) + 1 AS INT) AS days,
             max(load_date) < (SELECT max(load_date) FROM job_listings) AS closed
      FROM r GROUP BY 1),
v AS (SELECT s.*, category FROM s JOIN r USING (job_id) WHERE k = 1),
d AS (SELECT category, days, count(*) FILTER (closed) AS closed FROM v GROUP BY 1, 2 HAVING closed > 0),
a AS (SELECT d.category, d.days, count(*) AS at_risk, any_value(d.closed) AS closed
      FROM d JOIN v ON d.category IS NOT DISTINCT FROM v.category AND v.days >= d.days GROUP BY 1, 2)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY category ORDER BY days) AS share_listed FROM a
"""


def forecast_category_demand(spark: SparkSession, folder: str) -> DataFrame:
    return forecast_category_demand_df(Tables(spark, folder).job_listings)


def layoff_waves_by_company(spark: SparkSession, folder: str) -> DataFrame:
    return layoff_waves_by_company_df(Tables(spark, folder).warn_events)

"""Staged models and the return-on-tuition and outlook mart.

Staged models are lazy DataFrames (optionally registered as views); the mart
is a table rebuilt in full on each run.  Aggregation happens before any
join: the three per-group aggregates are combined on their common key, and
the institution grid is formed by exploding the small per-group array onto
each institution row, so the fact tables are scanned once and never joined
to institutions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from careerscope.functions.money import debt_to_earnings, roi, value_index
from careerscope.functions.numbers import round_half_away, safe_ratio, to_whole_number
from careerscope.functions.places import STATE_NAMES, state_full_name
from careerscope.operators.dedupe import keep_last
from careerscope.operators.lookup import map_occupation_group
from careerscope.sources.schemas import INSTITUTIONS, PROJECTION_MEASURES
from careerscope.sources.tables import Tables
from careerscope.sources.workspace import new_run_dir

GROUP = "occupation_group"


# --- staged models -----------------------------------------------------------

def stage_institutions_df(institutions: DataFrame) -> DataFrame:
    """Institutions with state names spelled out and four return measures."""
    i = institutions
    cols = [state_full_name(F.col("state")).alias("state") if c == "state" else F.col(c)
            for c in INSTITUTIONS.fieldNames()]
    return i.select(
        *cols,
        roi(F.col("earnings_10yrs"), F.col("tuition_in_state")).alias("roi_in_state"),
        roi(F.col("earnings_10yrs"), F.col("tuition_out_of_state")).alias("roi_out_of_state"),
        debt_to_earnings(F.col("median_debt"), F.col("earnings_10yrs")).alias("debt_to_earnings_ratio"),
        value_index(F.col("earnings_10yrs"), F.col("avg_net_price")).alias("value_index"),
    )


def latest_listing_per_advert(job_listings: DataFrame) -> DataFrame:
    """Each advert's row with the greatest load date."""
    return keep_last(job_listings, ["job_id"], ["load_date"])


def stage_jobs_df(job_listings: DataFrame, category_groups: DataFrame, latest_only: bool = False) -> DataFrame:
    """Adverts reduced to place, category, whole-number pay, dates and group.

    Every load date counts unless ``latest_only``, which keeps each advert's
    latest listing only.
    """
    jobs = job_listings.select("job_id", "state", "city", "category", "salary_avg", "posting_date", "load_date")
    if latest_only:
        jobs = latest_listing_per_advert(jobs)
    jobs = jobs.withColumn("salary_avg", round_half_away(F.col("salary_avg")))
    return map_occupation_group(jobs, category_groups, "category")


def stage_layoffs_df(warn_events: DataFrame, industry_groups: DataFrame) -> DataFrame:
    """Layoff notices reduced to place, industry, workers, date and group."""
    w = warn_events.select("state", "city", "industry", "number_of_workers", "effective_date")
    return map_occupation_group(w, industry_groups, "industry")


def stage_projections_df(employment_projections: DataFrame, title_groups: DataFrame) -> DataFrame:
    """Projection rows with whole-number measures and group, one row per job-title row."""
    p = employment_projections.select(
        "occupation_title", "occupation_code",
        *[to_whole_number(F.col(m)).alias(m) for m in PROJECTION_MEASURES],
        "typical_entry_level_education", "load_timestamp",
    )
    return map_occupation_group(p, title_groups, "occupation_title")


def stage_lookups_df(category_groups: DataFrame, industry_groups: DataFrame, title_groups: DataFrame) -> DataFrame:
    """The three group maps in one tagged table; repeats kept."""
    parts = [
        (category_groups, "category", "CATEGORY"),
        (industry_groups, "industry", "INDUSTRY"),
        (title_groups, "occupation_title", "OCCUPATION_TITLE"),
    ]
    out = None
    for df, key, tag in parts:
        part = df.select(F.lit(tag).alias("lookup_type"), F.col(key).alias("raw_value"), F.col(GROUP))
        out = part if out is None else out.unionByName(part)
    return out


# --- per-group aggregates ------------------------------------------------------

def jobs_by_group_df(stg_jobs: DataFrame) -> DataFrame:
    return stg_jobs.groupBy(GROUP).agg(
        F.count(F.lit(1)).alias("job_postings"), F.avg("salary_avg").alias("avg_job_salary")
    )


def layoffs_by_group_df(stg_layoffs: DataFrame) -> DataFrame:
    return stg_layoffs.groupBy(GROUP).agg(F.sum("number_of_workers").alias("employees_laid_off"))


def projections_by_group_df(stg_projections: DataFrame) -> DataFrame:
    """Means over job-title rows, so an occupation weighs once per job title."""
    return stg_projections.groupBy(GROUP).agg(
        F.avg("employment_2024").cast("double").alias("employment_2024"),
        F.avg("employment_2034").cast("double").alias("employment_2034"),
        F.avg("employment_percent_change_2024_2034").cast("double").alias("employment_pct_change"),
        F.avg("median_annual_wage_2024").cast("double").alias("median_annual_wage_2024"),
    )


def projections_by_occupation_df(stg_projections: DataFrame) -> DataFrame:
    """Means weighting each occupation once: first per (group, code), then per group."""
    per_occ = stg_projections.groupBy(GROUP, "occupation_code").agg(
        *[F.avg(m).alias(m) for m in ("employment_2024", "employment_2034",
                                      "employment_percent_change_2024_2034", "median_annual_wage_2024")]
    )
    return per_occ.groupBy(GROUP).agg(
        F.avg("employment_2024").alias("employment_2024"),
        F.avg("employment_2034").alias("employment_2034"),
        F.avg("employment_percent_change_2024_2034").alias("employment_pct_change"),
        F.avg("median_annual_wage_2024").alias("median_annual_wage_2024"),
    )


def group_metrics(jobs_g: DataFrame, layoffs_g: DataFrame, proj_g: DataFrame) -> DataFrame:
    """One row per group seen in any of the three fact models, with its national metrics.

    The full outer joins on the group key yield exactly the union of groups;
    a group missing from one side keeps NULLs there, never 0.
    """
    m = jobs_g.join(layoffs_g, GROUP, "full").join(proj_g, GROUP, "full")
    return m.withColumn("layoff_to_posting_ratio", safe_ratio(F.col("employees_laid_off"), F.col("job_postings")))


MART_METRICS = (
    "job_postings", "avg_job_salary", "employees_laid_off", "layoff_to_posting_ratio",
    "employment_2024", "employment_2034", "employment_pct_change", "median_annual_wage_2024",
)


def institution_group_grid(institutions: DataFrame, metrics: DataFrame, metric_cols) -> DataFrame:
    """Every institution row against every group, regardless of state.

    The per-group metrics (one row per occupation group, a taxonomy of a few
    dozen values) are packed into one array by a scalar subquery and exploded
    on each institution row, so the grid is formed map-side: the institutions
    are neither shuffled nor joined.
    """
    packed = metrics.select(F.collect_list(F.struct(GROUP, *metric_cols)).alias("g")).scalar()
    grid = institutions.select("*", F.explode(packed).alias("__g"))
    return grid.select(*institutions.columns, F.col(f"__g.{GROUP}").alias(GROUP),
                       *[F.col(f"__g.{m}").alias(m) for m in metric_cols])


def roi_outlook_mart_df(
    institutions: DataFrame, job_listings: DataFrame, warn_events: DataFrame, employment_projections: DataFrame,
    category_groups: DataFrame, industry_groups: DataFrame, title_groups: DataFrame, latest_jobs: bool = False,
) -> DataFrame:
    """For every institution and occupation group: return on tuition beside national outlook."""
    jobs = jobs_by_group_df(stage_jobs_df(job_listings, category_groups, latest_only=latest_jobs))
    return roi_outlook_of_groups(institutions, jobs, warn_events, employment_projections, industry_groups, title_groups)


def roi_outlook_of_groups(institutions: DataFrame, jobs_by_group: DataFrame, warn_events: DataFrame,
                          employment_projections: DataFrame, industry_groups: DataFrame,
                          title_groups: DataFrame) -> DataFrame:
    """The mart from adverts that are already summed per group."""
    inst = stage_institutions_df(institutions).select(
        "institution_id", "institution_name", F.col("state").alias("institution_state"),
        "roi_in_state", "roi_out_of_state", "debt_to_earnings_ratio", "value_index",
    )
    metrics = group_metrics(
        jobs_by_group,
        layoffs_by_group_df(stage_layoffs_df(warn_events, industry_groups)),
        projections_by_group_df(stage_projections_df(employment_projections, title_groups)),
    )
    inst_cols = ["institution_id", "institution_name", "institution_state"]
    roi_cols = ["roi_in_state", "roi_out_of_state", "debt_to_earnings_ratio", "value_index"]
    grid = institution_group_grid(inst, metrics, list(MART_METRICS))
    return grid.select(*inst_cols, GROUP, *roi_cols, *MART_METRICS)


def state_roi_outlook_df(
    institutions: DataFrame, job_listings: DataFrame, warn_events: DataFrame, employment_projections: DataFrame,
    category_groups: DataFrame, industry_groups: DataFrame, title_groups: DataFrame,
) -> DataFrame:
    """Per institution and group: return beside job demand and layoffs in the institution's own state.

    State metrics are aggregated per (state, group) first and joined on both
    keys after the grid is formed, so the join input is the small aggregate.
    """
    inst = institutions.select(
        "institution_id", "state",
        roi(F.col("earnings_10yrs"), F.col("tuition_in_state")).alias("roi_in_state"),
        debt_to_earnings(F.col("median_debt"), F.col("earnings_10yrs")).alias("debt_to_earnings_ratio"),
    )
    sj = stage_jobs_df(job_listings, category_groups)
    sl = stage_layoffs_df(warn_events, industry_groups)
    sp = stage_projections_df(employment_projections, title_groups)
    metrics = group_metrics(jobs_by_group_df(sj), layoffs_by_group_df(sl), projections_by_group_df(sp))
    grid = institution_group_grid(inst, metrics, ["employment_pct_change", "median_annual_wage_2024"])
    sjobs = sj.where(F.col("state").isNotNull()).groupBy("state", GROUP).agg(
        F.count(F.lit(1)).alias("state_job_postings"), F.avg("salary_avg").alias("state_avg_job_salary"))
    slay = sl.where(F.col("state").isNotNull()).groupBy("state", GROUP).agg(
        F.sum("number_of_workers").alias("state_employees_laid_off"))
    out = grid.join(sjobs, ["state", GROUP], "left").join(slay, ["state", GROUP], "left")
    return out.select(
        "institution_id", "state", GROUP, "roi_in_state", "debt_to_earnings_ratio",
        "state_job_postings", "state_avg_job_salary", "state_employees_laid_off",
        "employment_pct_change", "median_annual_wage_2024",
    )


def group_outlook_summary_df(
    job_listings: DataFrame, warn_events: DataFrame, employment_projections: DataFrame,
    category_groups: DataFrame, industry_groups: DataFrame, title_groups: DataFrame,
) -> DataFrame:
    """One line per group with demand, layoffs, projections and its rank by projected growth."""
    m = group_metrics(
        jobs_by_group_df(stage_jobs_df(job_listings, category_groups)),
        layoffs_by_group_df(stage_layoffs_df(warn_events, industry_groups)),
        projections_by_group_df(stage_projections_df(employment_projections, title_groups)),
    )
    # One row per group: a single-partition window over a few dozen rows.
    rank = F.when(F.col("employment_pct_change").isNotNull(),
                  F.dense_rank().over(Window.orderBy(F.col("employment_pct_change").desc_nulls_last())))
    return m.select(GROUP, "job_postings", "avg_job_salary", "employees_laid_off", "layoff_to_posting_ratio",
                    "employment_pct_change", "median_annual_wage_2024", rank.cast("int").alias("growth_rank"))


# --- runners -------------------------------------------------------------------

def _mart_inputs(t: Tables):
    return (t.institutions, t.job_listings, t.warn_events, t.employment_projections,
            t.category_groups, t.industry_groups, t.title_groups)


def register_staged_views(spark: SparkSession, folder: str, prefix: str = "") -> None:
    """Register the five staged models as temporary views."""
    t = Tables(spark, folder)
    stage_institutions_df(t.institutions).createOrReplaceTempView(prefix + "stg_institution")
    stage_jobs_df(t.job_listings, t.category_groups).createOrReplaceTempView(prefix + "stg_jobs")
    stage_layoffs_df(t.warn_events, t.industry_groups).createOrReplaceTempView(prefix + "stg_warn")
    stage_projections_df(t.employment_projections, t.title_groups).createOrReplaceTempView(prefix + "stg_bls")
    stage_lookups_df(t.category_groups, t.industry_groups, t.title_groups).createOrReplaceTempView(
        prefix + "stg_lookups")


def write_mart(spark: SparkSession, mart: DataFrame, path: str) -> DataFrame:
    """Rebuild the mart table in full and read it back."""
    mart.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_roi_outlook_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: register the staged views, rebuild the mart table, return it."""
    register_staged_views(spark, folder)
    mart = roi_outlook_mart_df(*_mart_inputs(Tables(spark, folder)))
    return write_mart(spark, mart, new_run_dir(spark, "roi_outlook_mart") + "/mart")


def roi_outlook_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The mart as a lazy DataFrame, without writing it."""
    return roi_outlook_mart_df(*_mart_inputs(Tables(spark, folder)))


def roi_outlook_mart_latest_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return roi_outlook_mart_df(*_mart_inputs(Tables(spark, folder)), latest_jobs=True)


def state_roi_outlook(spark: SparkSession, folder: str) -> DataFrame:
    return state_roi_outlook_df(*_mart_inputs(Tables(spark, folder)))


def group_outlook_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return group_outlook_summary_df(t.job_listings, t.warn_events, t.employment_projections,
                                    t.category_groups, t.industry_groups, t.title_groups)


def stage_institutions(spark: SparkSession, folder: str) -> DataFrame:
    return stage_institutions_df(Tables(spark, folder).institutions)


def stage_jobs(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return stage_jobs_df(t.job_listings, t.category_groups)


def stage_layoffs(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return stage_layoffs_df(t.warn_events, t.industry_groups)


def stage_projections(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return stage_projections_df(t.employment_projections, t.title_groups)


def stage_lookups(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return stage_lookups_df(t.category_groups, t.industry_groups, t.title_groups)


def jobs_by_group(spark: SparkSession, folder: str) -> DataFrame:
    return jobs_by_group_df(stage_jobs(spark, folder))


def layoffs_by_group(spark: SparkSession, folder: str) -> DataFrame:
    return layoffs_by_group_df(stage_layoffs(spark, folder))


def projections_by_group(spark: SparkSession, folder: str) -> DataFrame:
    return projections_by_group_df(stage_projections(spark, folder))


def projections_by_occupation_weight(spark: SparkSession, folder: str) -> DataFrame:
    return projections_by_occupation_df(stage_projections(spark, folder))


# --- reference SQL (DuckDB dialect) used by the tests ----------------------------

_STATE_CASE = "CASE state " + " ".join(
    f"WHEN '{code}' THEN '{name}'" for code, name in STATE_NAMES.items()) + " ELSE state END"


def _whole(col: str) -> str:
    v = f"replace({col}, ',', '')"
    return (f"CASE WHEN regexp_full_match({v}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN CAST(round(CAST({v} AS DOUBLE)) AS BIGINT) END")


STAGE_INSTITUTIONS_SQL = f"""
SELECT institution_id, institution_name, {_STATE_CASE} AS state, city, zip_code, region_id, website,
       school_type, ownership, student_size, admission_rate, tuition_in_state, tuition_out_of_state,
       avg_net_price, federal_grants, loans_amount, earnings_10yrs, earnings_6yrs, median_debt,
       completion_rate, CAST(load_timestamp AS TIMESTAMP) AS load_timestamp,
       CASE WHEN tuition_in_state > 0 THEN earnings_10yrs - tuition_in_state END AS roi_in_state,
       CASE WHEN tuition_out_of_state > 0 THEN earnings_10yrs - tuition_out_of_state END AS roi_out_of_state,
       CASE WHEN earnings_10yrs > 0 THEN median_debt / earnings_10yrs END AS debt_to_earnings_ratio,
       earnings_10yrs - avg_net_price AS value_index
FROM institutions
"""

STAGE_JOBS_SQL = """
SELECT j.job_id, j.state, j.city, j.category, CAST(round(j.salary_avg) AS BIGINT) AS salary_avg,
       j.posting_date, j.load_date, coalesce(l.occupation_group, 'Other / Unmapped') AS occupation_group
FROM job_listings j LEFT JOIN category_groups l ON j.category = l.category
"""

STAGE_LAYOFFS_SQL = """
SELECT w.state, w.city, w.industry, w.number_of_workers, w.effective_date,
       coalesce(l.occupation_group, 'Other / Unmapped') AS occupation_group
FROM warn_events w LEFT JOIN industry_groups l ON w.industry = l.industry
"""

STAGE_PROJECTIONS_SQL = f"""
SELECT p.occupation_title, p.occupation_code,
       {_whole('p.employment_2024')} AS employment_2024,
       {_whole('p.employment_2034')} AS employment_2034,
       {_whole('p.employment_change_2024_2034')} AS employment_change_2024_2034,
       {_whole('p.employment_percent_change_2024_2034')} AS employment_percent_change_2024_2034,
       {_whole('p.occupational_openings_2024_2034_annual_avg')} AS occupational_openings_2024_2034_annual_avg,
       {_whole('p.median_annual_wage_2024')} AS median_annual_wage_2024,
       p.typical_entry_level_education, p.load_timestamp,
       coalesce(l.occupation_group, 'Other / Unmapped') AS occupation_group
FROM employment_projections p LEFT JOIN title_groups l ON p.occupation_title = l.occupation_title
"""

STAGE_LOOKUPS_SQL = """
SELECT 'CATEGORY' AS lookup_type, category AS raw_value, occupation_group FROM category_groups
UNION ALL SELECT 'INDUSTRY', industry, occupation_group FROM industry_groups
UNION ALL SELECT 'OCCUPATION_TITLE', occupation_title, occupation_group FROM title_groups
"""

JOBS_BY_GROUP_SQL = f"""
SELECT occupation_group, count(*) AS job_postings, avg(salary_avg) AS avg_job_salary
FROM ({STAGE_JOBS_SQL}) GROUP BY occupation_group
"""

LAYOFFS_BY_GROUP_SQL = f"""
SELECT occupation_group, CAST(sum(number_of_workers) AS BIGINT) AS employees_laid_off
FROM ({STAGE_LAYOFFS_SQL}) GROUP BY occupation_group
"""

PROJECTIONS_BY_GROUP_SQL = f"""
SELECT occupation_group, avg(employment_2024) AS employment_2024, avg(employment_2034) AS employment_2034,
       avg(employment_percent_change_2024_2034) AS employment_pct_change,
       avg(median_annual_wage_2024) AS median_annual_wage_2024
FROM ({STAGE_PROJECTIONS_SQL}) GROUP BY occupation_group
"""

PROJECTIONS_BY_OCCUPATION_WEIGHT_SQL = f"""
WITH o AS (
  SELECT occupation_group, occupation_code, avg(employment_2024) e24, avg(employment_2034) e34,
         avg(employment_percent_change_2024_2034) pct, avg(median_annual_wage_2024) wage
  FROM ({STAGE_PROJECTIONS_SQL}) GROUP BY occupation_group, occupation_code)
SELECT occupation_group, avg(e24) AS employment_2024, avg(e34) AS employment_2034,
       avg(pct) AS employment_pct_change, avg(wage) AS median_annual_wage_2024
FROM o GROUP BY occupation_group
"""

_GROUP_METRICS_SQL = f"""
  jg AS ({JOBS_BY_GROUP_SQL}),
  lg AS ({LAYOFFS_BY_GROUP_SQL}),
  pg AS ({PROJECTIONS_BY_GROUP_SQL}),
  g AS (SELECT occupation_group FROM jg UNION SELECT occupation_group FROM lg
        UNION SELECT occupation_group FROM pg),
  m AS (SELECT g.occupation_group, jg.job_postings, jg.avg_job_salary, lg.employees_laid_off,
               CASE WHEN jg.job_postings > 0 THEN lg.employees_laid_off / jg.job_postings END
                 AS layoff_to_posting_ratio,
               pg.employment_2024, pg.employment_2034, pg.employment_pct_change, pg.median_annual_wage_2024
        FROM g LEFT JOIN jg USING (occupation_group) LEFT JOIN lg USING (occupation_group)
               LEFT JOIN pg USING (occupation_group))
"""

ROI_OUTLOOK_MART_SQL = f"""
WITH si AS ({STAGE_INSTITUTIONS_SQL}),
{_GROUP_METRICS_SQL}
SELECT si.institution_id, si.institution_name, si.state AS institution_state, m.occupation_group,
       si.roi_in_state, si.roi_out_of_state, si.debt_to_earnings_ratio, si.value_index,
       m.job_postings, m.avg_job_salary, m.employees_laid_off, m.layoff_to_posting_ratio,
       m.employment_2024, m.employment_2034, m.employment_pct_change, m.median_annual_wage_2024
FROM si CROSS JOIN m
"""

GROUP_OUTLOOK_SUMMARY_SQL = f"""
WITH {_GROUP_METRICS_SQL}
SELECT occupation_group, job_postings, avg_job_salary, employees_laid_off, layoff_to_posting_ratio,
       employment_pct_change, median_annual_wage_2024,
       CASE WHEN employment_pct_change IS NOT NULL THEN
         CAST(dense_rank() OVER (ORDER BY employment_pct_change DESC NULLS LAST) AS INTEGER) END AS growth_rank
FROM m
"""

STATE_ROI_OUTLOOK_SQL = f"""
WITH sj AS ({STAGE_JOBS_SQL}), sl AS ({STAGE_LAYOFFS_SQL}),
{_GROUP_METRICS_SQL},
  sjs AS (SELECT state, occupation_group, count(*) n, avg(salary_avg) s FROM sj
          WHERE state IS NOT NULL GROUP BY ALL),
  sls AS (SELECT state, occupation_group, CAST(sum(number_of_workers) AS BIGINT) w FROM sl
          WHERE state IS NOT NULL GROUP BY ALL)
SELECT i.institution_id, i.state, m.occupation_group,
       CASE WHEN i.tuition_in_state > 0 THEN i.earnings_10yrs - i.tuition_in_state END AS roi_in_state,
       CASE WHEN i.earnings_10yrs > 0 THEN i.median_debt / i.earnings_10yrs END AS debt_to_earnings_ratio,
       sjs.n AS state_job_postings, sjs.s AS state_avg_job_salary, sls.w AS state_employees_laid_off,
       m.employment_pct_change, m.median_annual_wage_2024
FROM institutions i CROSS JOIN m
LEFT JOIN sjs ON sjs.state = i.state AND sjs.occupation_group = m.occupation_group
LEFT JOIN sls ON sls.state = i.state AND sls.occupation_group = m.occupation_group
"""

ROI_OUTLOOK_MART_LATEST_JOBS_SQL = ROI_OUTLOOK_MART_SQL.replace(
    "FROM job_listings j LEFT JOIN",
    "FROM (SELECT * FROM job_listings QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY load_date DESC) = 1)"
    " j LEFT JOIN",
)

RUN_MODEL_TESTS_SQL = f"""
WITH si AS ({STAGE_INSTITUTIONS_SQL}), sj AS ({STAGE_JOBS_SQL}), sl AS ({STAGE_LAYOFFS_SQL}),
sp AS ({STAGE_PROJECTIONS_SQL}), sk AS ({STAGE_LOOKUPS_SQL}), mart AS ({ROI_OUTLOOK_MART_SQL.replace("WITH si AS", "WITH si2 AS").replace("FROM si CROSS", "FROM si2 si CROSS")})
SELECT 'staged_institutions' AS model, 'institution_id' AS column_name, 'not_null' AS test,
       count(*) FILTER (WHERE institution_id IS NULL) AS failures FROM si
UNION ALL SELECT 'staged_institutions', 'state', 'not_null', count(*) FILTER (WHERE state IS NULL) FROM si
UNION ALL SELECT 'staged_jobs', 'job_id', 'not_null', count(*) FILTER (WHERE job_id IS NULL) FROM sj
UNION ALL SELECT 'staged_jobs', 'state', 'not_null', count(*) FILTER (WHERE state IS NULL) FROM sj
UNION ALL SELECT 'staged_jobs', 'occupation_group', 'not_null', count(*) FILTER (WHERE occupation_group IS NULL) FROM sj
UNION ALL SELECT 'staged_layoffs', 'state', 'not_null', count(*) FILTER (WHERE state IS NULL) FROM sl
UNION ALL SELECT 'staged_layoffs', 'occupation_group', 'not_null', count(*) FILTER (WHERE occupation_group IS NULL) FROM sl
UNION ALL SELECT 'staged_layoffs', 'number_of_workers', 'not_null', count(*) FILTER (WHERE number_of_workers IS NULL) FROM sl
UNION ALL SELECT 'staged_projections', 'occupation_title', 'not_null', count(*) FILTER (WHERE occupation_title IS NULL) FROM sp
UNION ALL SELECT 'staged_projections', 'occupation_group', 'not_null', count(*) FILTER (WHERE occupation_group IS NULL) FROM sp
UNION ALL SELECT 'staged_lookups', 'raw_value', 'not_null', count(*) FILTER (WHERE raw_value IS NULL) FROM sk
UNION ALL SELECT 'staged_lookups', 'occupation_group', 'not_null', count(*) FILTER (WHERE occupation_group IS NULL) FROM sk
UNION ALL SELECT 'roi_outlook_mart', 'institution_id', 'not_null', count(*) FILTER (WHERE institution_id IS NULL) FROM mart
UNION ALL SELECT 'roi_outlook_mart', 'institution_state', 'not_null', count(*) FILTER (WHERE institution_state IS NULL) FROM mart
UNION ALL SELECT 'roi_outlook_mart', 'occupation_group', 'not_null', count(*) FILTER (WHERE occupation_group IS NULL) FROM mart
UNION ALL SELECT 'staged_jobs', 'job_id', 'unique',
       (SELECT count(*) FROM (SELECT job_id FROM sj WHERE job_id IS NOT NULL GROUP BY job_id HAVING count(*) > 1))
UNION ALL SELECT 'staged_lookups', 'lookup_type', 'accepted_values',
       count(*) FILTER (WHERE lookup_type IS NOT NULL AND lookup_type NOT IN ('CATEGORY', 'INDUSTRY', 'OCCUPATION_TITLE'))
       FROM sk
"""

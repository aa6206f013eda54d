"""Reports from stored summaries, and college data in time, against plain computations over the whole tables."""

import datetime as dt
import math

from pyspark.sql import functions as F

from careerscope.plans import  models, summaries
from careerscope.plans.loads import load_jobs
from careerscope.sources.tables import Tables


def _close(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def _same(found, wanted, key):
    got, want = ({tuple(r[k] for k in key): r for r in df.collect()} for df in (found, wanted))
    assert got.keys() == want.keys() and got
    for k, r in want.items():
        for c in wanted.columns:
            assert r[c] == got[k][c] if not isinstance(r[c], float) else _close(r[c], got[k][c]), (k, c, r[c], got[k][c])


def test_periods_equal_the_adverts_themselves(spark, sf001):
    jobs, found = Tables(spark, sf001).job_listings, summaries.period_market_report(spark, sf001)
    first = jobs.agg(F.min("load_date")).first()[0]
    parts = [jobs.select("*", F.lit(n).alias("period"), c.alias("period_start")) for n, c in (
        ("week", F.date_sub("load_date", F.weekday("load_date"))), ("month", F.trunc("load_date", "month")), ("all", F.lit(first)))]
    key = ["category", "period", "period_start"]
    plain = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy(*key).agg(
        F.count("*").alias("job_count"), F.count("salary_avg").alias("jobs_with_salary"), F.avg("salary_avg").alias("avg_salary"),
        F.min("salary_min").alias("min_salary"), F.max("salary_max").alias("max_salary"),
        F.count_distinct("job_id").alias("ids"), F.count_distinct("company").alias("companies"),
        F.array_sort(F.collect_list("salary_avg")).alias("salaries"))
    _same(found, plain.drop("ids", "companies", "salaries"), key)
    near = []
    for r in found.join(plain.select(*key, "ids", "companies", "salaries"), key).collect():
        near += [abs(e - n) <= max(1, 0.05 * n) for e, n in ((r.adverts_estimate, r.ids), (r.companies_estimate, r.companies))]
        if r.salaries:
            ranks = [i + 1 for i, s in enumerate(r.salaries) if s == r.median_salary]
            assert min(abs(i - (len(r.salaries) + 1) / 2) for i in ranks) <= max(1, 0.03 * len(r.salaries))
        else:
            assert r.median_salary is None
    assert sum(near) >= 0.95 * len(near)


def test_a_date_loaded_again_replaces_its_summary(spark, tmp_path):
    def jobs(*rows):
        return spark.createDataFrame([(dt.date(2025, 9, d), i, "it", "c", pay) for d, i, pay in rows],
                                     "load_date date, job_id string, category string, company string, salary_avg double").select(
            "*", F.col("salary_avg").alias("salary_min"), F.col("salary_avg").alias("salary_max"))
    summaries.store_demand(jobs((1, "a", 10.0), (2, "a", None), (2, "b", 20.0)), f"{tmp_path}/s")
    summaries.store_demand(jobs((2, "c", None)), f"{tmp_path}/s")
    row = summaries.demand_by_period(spark.read.parquet(f"{tmp_path}/s")).where("period = 'all'").first()
    assert (row.job_count, row.jobs_with_salary, row.avg_salary, row.median_salary, row.adverts_estimate) == (2, 1, 10, 10, 2)


def test_maintained_mart_equals_a_full_rebuild(spark, sf0001):
    t = Tables(spark, sf0001)
    wanted = models.roi_outlook_mart_df(t.institutions, load_jobs(spark, sf0001), t.warn_events, t.employment_projections,
                                        t.category_groups, t.industry_groups, t.title_groups)
    order = wanted.columns[:4]
    found, wanted = (sorted(df.collect(), key=lambda r: str([r[c] for c in order])) for df in (
        summaries.maintain_roi_outlook_mart(spark, sf0001), wanted))
    assert len(found) == len(wanted) > 0
    for a, b in zip(found, wanted):
        assert all(_close(x, y) for x, y in zip(a, b))


COLLEGES = "institution_id bigint, institution_name string, state string, tuition_in_state double, earnings_10yrs double, median_debt double"

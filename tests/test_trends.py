import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from careerscope.plans import trends
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["salary_growth_by_category", "hiring_around_layoffs", "degree_requirement_outlook",
                                  "vacancy_survival_by_category", "layoff_waves_by_company"])
def test_matches_reference_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    assert_same_rows(getattr(trends, name)(spark, folder), folder, getattr(trends, name.upper() + "_SQL"))


def test_a_missing_month_is_not_bridged(spark):
    jobs = spark.sql("""SELECT 'a' AS category, cast(m AS date) AS posting_date, cast(s AS double) AS salary_avg
                        FROM VALUES ('2025-01-31', 10), ('2025-02-01', 15), ('2025-04-01', 30) AS t(m, s)""")
    rows = trends.salary_growth_by_category_df(jobs).orderBy("month").collect()
    assert [r.previous_median for r in rows] == [None, 10.0, None] and rows[1].growth == 0.5


def test_demand_forecast_is_near_that_of_the_usual_mean(spark, data_root):
    jobs = spark.read.parquet(os.path.join(data_root, "sf0.1", "job_listings.parquet"))
    daily = jobs.groupBy("load_date").pivot("category").count().na.fill(0).toPandas().set_index("load_date").sort_index()
    before, after = daily.iloc[:-14], daily.iloc[-14:]
    known = jobs.where(F.col("load_date") <= F.lit(before.index[-1]))
    found = trends.forecast_category_demand_df(known).toPandas()
    assert len(found) == 14 * daily.shape[1]
    forecast = found.pivot(index="forecast_date", columns="category", values="postings_forecast")
    error = abs(after.to_numpy() - forecast[daily.columns].to_numpy()).mean()
    assert error <= 1.1 * abs(after - before.iloc[-28:].mean()).to_numpy().mean()


def test_demand_forecast_counts_missing_days_as_zero(spark):
    # "a" is listed on one of three load dates, "b" on all.
    rows = [("a", date(2025, 9, 1)), *[("b", date(2025, 9, d)) for d in (1, 2, 4, 4)]]
    jobs = spark.createDataFrame(rows, "category string, load_date date")
    found = trends.forecast_category_demand_df(jobs, days=2).collect()
    assert sorted(map(tuple, found)) == [("a", date(2025, 9, 5), 0.0), ("a", date(2025, 9, 6), 0.0),
                                         ("b", date(2025, 9, 5), 1.0), ("b", date(2025, 9, 6), 1.0)]
    assert trends.forecast_category_demand_df(jobs.limit(0)).count() == 0

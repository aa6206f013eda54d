import os

import pytest

from careerscope.plans import reports
from tests.oracle import assert_same_rows

NAMES = [
    "skill_demand_index", "salary_trends", "job_market_by_location", "company_hiring_trends",
    "job_load_stats", "advert_listing_spans", "daily_advert_churn", "posting_lag_by_category",
    "salary_by_state_and_group", "layoff_stats", "layoffs_by_group_month",
    "layoff_posting_pressure_by_month", "companies_hiring_while_laying_off", "wage_stats",
    "institution_range_profile", "institution_null_profile", "institution_value_by_state",
    "top_institutions_by_roi", "state_labour_market_summary",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    sql = getattr(reports, name.upper() + "_SQL")
    assert_same_rows(getattr(reports, name)(spark, folder), folder, sql)


def test_load_stats_of_a_missing_date_is_one_zero_row(spark, data_root):
    df = reports.job_load_stats(spark, os.path.join(data_root, "sf0.001"), run_date="1999-01-01")
    rows = df.collect()
    assert len(rows) == 1 and rows[0].total_records == 0 and rows[0].avg_min_salary is None

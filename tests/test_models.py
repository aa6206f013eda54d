import os

import pytest

from careerscope.plans import models
from tests.oracle import assert_same_rows

CASES = [
    ("stage_institutions", models.STAGE_INSTITUTIONS_SQL),
    ("stage_jobs", models.STAGE_JOBS_SQL),
    ("stage_layoffs", models.STAGE_LAYOFFS_SQL),
    ("stage_projections", models.STAGE_PROJECTIONS_SQL),
    ("stage_lookups", models.STAGE_LOOKUPS_SQL),
    ("jobs_by_group", models.JOBS_BY_GROUP_SQL),
    ("layoffs_by_group", models.LAYOFFS_BY_GROUP_SQL),
    ("projections_by_group", models.PROJECTIONS_BY_GROUP_SQL),
    ("projections_by_occupation_weight", models.PROJECTIONS_BY_OCCUPATION_WEIGHT_SQL),
    ("roi_outlook_mart", models.ROI_OUTLOOK_MART_SQL),
    ("roi_outlook_mart_latest_jobs", models.ROI_OUTLOOK_MART_LATEST_JOBS_SQL),
    ("state_roi_outlook", models.STATE_ROI_OUTLOOK_SQL),
    ("group_outlook_summary", models.GROUP_OUTLOOK_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, name, sql):
    folder = os.path.join(data_root, scale)
    assert_same_rows(getattr(models, name)(spark, folder), folder, sql)


def test_mart_is_rebuilt_and_views_registered(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    mart = models.build_roi_outlook_mart(spark, folder)
    assert_same_rows(mart, folder, models.ROI_OUTLOOK_MART_SQL)
    for view in ("stg_institution", "stg_jobs", "stg_warn", "stg_bls", "stg_lookups"):
        assert spark.catalog.tableExists(view)

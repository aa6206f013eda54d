import os
import random

import pytest
from careerscope.plans import reports
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_frontier_matches_reference_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    assert_same_rows(reports.institution_value_frontier(spark, folder), folder, reports.INSTITUTION_VALUE_FRONTIER_SQL)

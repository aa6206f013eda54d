import os

import pytest

from careerscope.plans import advert_texts
from careerscope.sources.tables import Tables
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["advert_version_history", "category_skill_terms"])
def test_matches_reference_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    assert_same_rows(getattr(advert_texts, name)(spark, folder), folder, getattr(advert_texts, name.upper() + "_SQL"))


def test_versions_end_at_changes_and_missing_loads(spark):
    # Loads on days 1, 2, 4, 5: "a" changes on day 4, "b" is missing on day 2.
    jobs = spark.sql("""SELECT job_id, make_date(2025, 9, d) AS load_date, company, cast(s AS double) AS salary_min
                        FROM VALUES ('a', 1, 'x', null), ('a', 2, 'x', null), ('a', 4, 'X', null), ('a', 5, 'X', null),
                                    ('b', 1, 'y', 'NaN'), ('b', 4, 'y', 'NaN'), ('b', 5, 'y', 'NaN') AS t(job_id, d, company, s)""")
    found = advert_texts.store_advert_versions(jobs).collect()
    assert sorted((r.job_id, r.valid_from.day, r.valid_to.day, r.company) for r in found) == [
        ("a", 1, 2, "x"), ("a", 4, 5, "X"), ("b", 1, 1, "y"), ("b", 4, 5, "y")]


def test_versions_that_lose_a_listing_are_refused(spark, sf0001, monkeypatch):
    jobs, whole = Tables(spark, sf0001).job_listings, advert_texts.advert_versions
    monkeypatch.setattr(advert_texts, "advert_versions", lambda j: whole(j).where("valid_from < valid_to"))
    with pytest.raises(ValueError, match="do not give back"):
        advert_texts.store_advert_versions(jobs)

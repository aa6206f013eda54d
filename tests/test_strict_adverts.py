"""Strict validation on adverts made up for the test."""

from careerscope.plans import feeds


def test_adverts_without_company_or_location_are_rejected(spark):
    rows = [("d1", "1", "Clerk", "Acme", "Boston", "Office"), ("d1", "2", "Clerk", "", "Boston", "Office"),
            ("d1", "3", "Clerk", "Acme", "", "Office"), ("d2", "4", "Clerk", "Acme", "Boston", "Office")]
    adverts = spark.createDataFrame(rows, ["run_date", "job_id", "job_title", "company", "location", "category"])
    got = {r.run_date: tuple(r)[1:] for r in feeds.strict_counts(adverts).collect()}
    assert got == {"d1": (1, 2, 1, 1), "d2": (1, 0, 0, 0)}

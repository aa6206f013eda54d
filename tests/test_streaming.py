"""Streams and repeated loads give the tables that one batch job over all input gives."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from careerscope.operators.quality import CheckFailed
from careerscope.plans import feeds, loads
from careerscope.sources.schemas import JOB_LISTINGS, JOB_PAGES
from careerscope.streaming import advert_state, increments, jobs, runs
from tests.oracle import assert_same_rows

ADVERT = ["job_id", "load_date", "job_title", "company", "salary_avg", "posting_date", "state", "category"]


def _rows(df, columns=None):
    return sorted(map(str, df.select(columns or df.columns).collect()))


def test_stream_of_pages_equals_batch_load(spark, data_root):
    folder = os.path.join(data_root, "odd")
    assert _rows(runs.stream_job_pages_to_listings(spark, folder)) == _rows(loads.load_jobs(spark, folder), ADVERT)


def test_split_of_pages_into_files_does_not_matter(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    pages = spark.read.parquet(os.path.join(folder, "job_pages.parquet"))
    want = _rows(feeds.transform_job_adverts_df(pages).where("job_id is not null"), ["job_id", "load_date", "category"])
    for files in (1, 5):
        at = f"{tmp_path}/{files}"
        pages.repartition(files, "page_id").write.parquet(f"{at}/pages")
        got = jobs.stream_job_pages_into(spark, f"{at}/pages", f"{at}/table", f"{at}/work", files_per_batch=1)
        rejected = spark.read.parquet(f"{at}/work/quarantine").count()
        assert set(_rows(got, ["job_id", "load_date", "category"])) <= set(want)
        assert got.count() == len(want) - rejected


PAGES = ["run_date", "search_area", "category", "category_pos", "page_id", "page", "status", "body"]


def _page(number, page, *adverts, area="a", day=dt.date(2025, 12, 1)):
    """A page of (id, title) adverts, made up for the test."""
    found = [{"id": i, "title": t, "company": {"display_name": "c"}} for i, t in adverts]
    return day, area, "it", 0, number, page, 200, json.dumps({"results": found})


def test_an_empty_page_takes_later_adverts_back(spark, tmp_path):
    batches = [[_page(1, 1, ("x", "first")), _page(2, 3, ("x", "late"), ("y", "late"), ("old", "late"))],
               [_page(3, 0, ("z", "earlier")), _page(4, 2), _page(5, 9, ("y", "other area"), area="b")],
               [_page(6, 0, ("x", "earliest")), _page(2, 3, ("y", "late"))],
               [_page(7, 1, ("n", "next month"), day=dt.date(2026, 1, 1))]]
    table, got = f"{tmp_path}/table", []
    given = {"job_id": "old", "load_date": dt.date(2025, 12, 1), "job_title": "given", "company": "c", "category": "it"}
    spark.createDataFrame([tuple(given.values())], "job_id string, load_date date, job_title string, company string, category string"
                          ).select([(F.col(f.name) if f.name in given else F.lit(None)).cast(f.dataType).alias(f.name)
                                    for f in JOB_LISTINGS.fields]).write.partitionBy("load_date").parquet(table)
    for n, pages in enumerate(batches):
        rows = spark.createDataFrame(pages, "run_date date, search_area string, category string, category_pos int, page_id "
                                            "bigint, page int, status int, body string")
        rows.select([(F.col(f.name) if f.name in PAGES else F.lit(None)).cast(f.dataType).alias(f.name)
                     for f in JOB_PAGES.fields]).coalesce(1).write.parquet(f"{tmp_path}/in/{n}")
        out = jobs.stream_job_pages_into(spark, f"{tmp_path}/in/*", table, f"{tmp_path}/work")
        got.append({r.job_id: r.job_title for r in out.collect()})
    assert got == [{"x": "first", "y": "late", "old": "late"},
                   {"x": "first", "z": "earlier", "y": "other area", "old": "given"},
                   {"x": "earliest", "z": "earlier", "y": "other area", "old": "given"},
                   {"x": "earliest", "z": "earlier", "y": "other area", "old": "given", "n": "next month"}]
    for state in ("checkpoint", "chosen-checkpoint"):  # what was kept for the old run date is gone
        assert spark.read.format("statestore").load(f"{tmp_path}/work/{state}").count() == 1


def test_pages_are_followed_as_one_row_each(spark, tmp_path):
    """Python is handed a page's adverts as a whole, so its work grows with the pages."""
    both = [_page(1, 1, ("x", "first"), ("y", "first"), ("", "no id"), ("z", "")), _page(2, 2)]  # made up for the test
    rows = spark.createDataFrame(both, "run_date date, search_area string, category string, category_pos int, page_id bigint, "
                                       "page int, status int, body string")
    got = {r.page: r for r in advert_state.page_offers(rows).collect()}
    assert got[1].job_ids == ["x", "y", None, None] and len(got[1].adverts) == 4
    assert got[2].job_ids is None and got[2].adverts is None


def test_streams_remember_places_but_not_adverts(spark, tmp_path):
    """State is held in memory, so it must not grow with the length of the texts."""
    title = "long title " * 5000  # made up for the test
    rows = spark.createDataFrame([_page(1, 1, ("x", title), ("y", title))], "run_date date, search_area string, category string, "
                                 "category_pos int, page_id bigint, page int, status int, body string")
    rows.select([(F.col(f.name) if f.name in PAGES else F.lit(None)).cast(f.dataType).alias(f.name)
                 for f in JOB_PAGES.fields]).write.parquet(f"{tmp_path}/in")
    out = jobs.stream_job_pages_into(spark, f"{tmp_path}/in", f"{tmp_path}/table", f"{tmp_path}/work")
    assert out.count() + spark.read.parquet(f"{tmp_path}/work/quarantine").count() == 2
    for state in ("checkpoint", "chosen-checkpoint"):
        held = spark.read.format("statestore").load(f"{tmp_path}/work/{state}").select(F.to_json("value").alias("v")).collect()
        assert held and all(len(r.v) < 1000 for r in held)


def test_only_load_dates_with_pages_are_copied(spark, tmp_path):
    days = [dt.date(2025, 11, 30), dt.date(2025, 12, 1)]
    for table, schema, rows in (("job_listings", JOB_LISTINGS, [("a", days[0]), ("a", days[1]), ("b", days[1])]),
                                ("job_pages", JOB_PAGES, [("a", days[1])])):
        df = spark.createDataFrame(rows, "id string, day date")
        df.select([(F.col("id") if f.name == "job_id" else F.col("day") if f.name in ("load_date", "run_date") else F.lit(None))
                   .cast(f.dataType).alias(f.name) for f in schema.fields]).write.parquet(f"{tmp_path}/in/{table}.parquet")
    others = runs._copy_adverts(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    copied = spark.read.schema(JOB_LISTINGS).parquet(f"{tmp_path}/out/job_listings")
    assert {(r.job_id, r.load_date) for r in copied.collect()} == {("a", days[1]), ("b", days[1])}
    assert [(r.job_id, r.load_date) for r in others.collect()] == [("a", days[0])]


def test_adverts_are_chosen_without_a_python_call_each(spark, tmp_path, capsys):
    offers = spark.readStream.schema(advert_state.OFFERS).parquet(str(tmp_path))
    advert_state.chosen_offers(offers).explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Python" not in plan and "Pandas" not in plan


def test_stream_of_notices_equals_null_safe_upsert(spark, data_root):
    folder = os.path.join(data_root, "odd")
    assert _rows(runs.stream_layoff_notices(spark, folder)) == _rows(
        loads.upsert_layoffs_null_safe(spark, folder).drop("load_timestamp"))


def test_weekly_layoffs_match_batch_aggregate(spark, data_root):
    from careerscope.functions.dates import week_start
    folder = os.path.join(data_root, "odd")
    typed = feeds.transform_layoff_notices(spark, folder)
    batch = typed.where(F.col("state").isNotNull() & F.col("effective_date").isNotNull()).groupBy(
        "state", week_start(F.col("effective_date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("notices"), F.sum("number_of_workers").alias("workers"))
    assert _rows(runs.stream_weekly_layoffs_by_state(spark, folder), batch.columns) == _rows(batch)


@pytest.mark.parametrize("job, sql", [(runs.stream_first_seen_adverts, runs.FIRST_SEEN_ADVERTS_SQL),
                                      (runs.stream_weekly_category_counts, runs.WEEKLY_CATEGORY_COUNTS_SQL)])
def test_advert_streams_match_sql(spark, data_root, job, sql):
    folder = os.path.join(data_root, "sf0.01")
    assert_same_rows(job(spark, folder), folder, sql)


def test_very_late_adverts_are_counted(spark, data_root, tmp_path):
    adverts = spark.read.parquet(os.path.join(data_root, "odd", "job_listings.parquet")).where("category is not null")
    one = adverts.limit(1).select([c for c in adverts.columns if c != "extracted_at"])
    for n, day in enumerate((dt.datetime(2025, 12, 1), dt.datetime(2025, 9, 2), dt.datetime(2025, 9, 3))):
        one.withColumn("extracted_at", F.lit(day).cast("timestamp_ntz")).coalesce(1).write.parquet(f"{tmp_path}/in/{n}")
    got = jobs.stream_weekly_category_counts_into(spark, f"{tmp_path}/in/*", f"{tmp_path}/work", files_per_batch=1)
    assert sorted((r.window_start, r.adverts) for r in got.collect()) == [
        (dt.datetime(2025, 9, 1), 2), (dt.datetime(2025, 12, 1), 1)]


def test_first_loads_create_their_tables_and_can_be_repeated(spark, data_root, tmp_path):
    folder, stamp = os.path.join(data_root, "sf0.001"), dt.datetime(2026, 1, 1)
    for feed, load in (("institution_pages", loads.load_institutions_into),
                       ("projection_rows", loads.load_projections_into), ("job_pages", loads.load_jobs_into)):
        batch = spark.read.parquet(os.path.join(folder, f"{feed}.parquet"))
        first, again = (_rows(load(spark, batch, f"{tmp_path}/{feed}", f"{tmp_path}/work", loaded_at=stamp).table)
                        for _ in range(2))
        assert first and (first == again or feed == "projection_rows")  # NULL keys are added again


def test_a_day_without_adverts_changes_nothing(spark, data_root, tmp_path):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.001", "job_pages.parquet"))
    empty = pages.withColumn("body", F.lit('{"count": 0}'))
    assert loads.load_jobs_into(spark, empty, f"{tmp_path}/table", f"{tmp_path}/work").table.count() == 0


def test_an_empty_pull_fails_alone_and_is_passed_by_the_stream(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    pages = spark.read.parquet(os.path.join(folder, "institution_pages.parquet"))
    empty = pages.withColumn("body", F.lit('{"results": []}'))
    with pytest.raises(CheckFailed):
        loads.load_institutions_into(spark, empty, f"{tmp_path}/table", f"{tmp_path}/work")
    for feed in ("job_pages", "warn_notices", "projection_rows"):
        spark.read.parquet(os.path.join(folder, f"{feed}.parquet")).write.parquet(f"{tmp_path}/in/{feed}")
    empty.coalesce(1).write.parquet(f"{tmp_path}/in/institution_pages")
    args = spark, f"{tmp_path}/in", f"{tmp_path}/warehouse", f"{tmp_path}/loads"
    spark.read.parquet(os.path.join(folder, "institutions.parquet")).write.parquet(f"{tmp_path}/warehouse/institutions")
    first = {r.feed: r for r in increments.load_landed_increments_into(*args, files_per_batch=1).collect()}
    assert first["institution_pages"].rejected == 1 and first["warn_notices"].table_rows > 0
    pages.coalesce(1).write.mode("append").parquet(f"{tmp_path}/in/institution_pages")
    second = {r.feed: r for r in increments.load_landed_increments_into(*args, files_per_batch=1).collect()}
    assert second["institution_pages"].rejected == 0
    assert second["warn_notices"].table_rows == first["warn_notices"].table_rows


def test_two_nights_on_one_warehouse(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    args = spark, folder, f"{tmp_path}/warehouse", folder, f"{tmp_path}/work"
    first = _rows(increments.nightly_refresh_into(*args))
    assert len(first) == 17 and _rows(increments.nightly_refresh_into(*args)) == first


def test_pages_without_adverts_are_empty_in_any_ansi_mode(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "odd", "job_pages.parquet"))
    counts = []
    before = spark.conf.get("spark.sql.ansi.enabled")
    for mode in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", mode)
        counts.append(feeds.extract_job_adverts_df(pages).count())
    spark.conf.set("spark.sql.ansi.enabled", before)
    assert counts == [937, 937]

"""Feeds checked against a plain-Python reading of the same landed pages."""

import json
import os
import re

import duckdb
from pyspark.sql import functions as F

from careerscope.plans import feeds

PLAIN = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _adverts(body):
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return []
    if isinstance(doc, list):
        items = doc
    elif isinstance(doc, dict) and isinstance(doc.get("results"), list):
        items = doc["results"]
    else:
        return []
    return items if all(isinstance(a, dict) for a in items) else []


def _num(v):
    if v is None:
        return None
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return float(v)
    return float(v) if isinstance(v, str) and PLAIN.match(v) else None


def brute_force_extract(path):
    rows = duckdb.sql(f"SELECT DISTINCT * FROM read_parquet('{path}') ORDER BY page_id").fetchall()
    cols = ["page_id", "run_date", "search_area", "category", "category_pos", "page", "status", "fetched_at", "body"]
    pages = [dict(zip(cols, r)) for r in rows]
    stops = {}
    for p in pages:
        if p["status"] == 200 and not _adverts(p["body"]):
            k = (p["run_date"], p["search_area"], p["category"])
            stops[k] = min(stops.get(k, p["page"]), p["page"])
    out = []
    for p in pages:
        k = (p["run_date"], p["search_area"], p["category"])
        if p["status"] != 200 or (k in stops and p["page"] > stops[k]):
            continue
        for pos, a in enumerate(_adverts(p["body"])):
            cat = a.get("category")
            tag = cat.get("tag") if isinstance(cat, dict) else cat
            comp = a.get("company") if isinstance(a.get("company"), dict) else {}
            loc = a.get("location") if isinstance(a.get("location"), dict) else {}
            out.append((p["run_date"], p["search_area"], p["category_pos"], p["page"], pos,
                        str(a.get("id") or ""), a.get("title") or "", comp.get("display_name") or "",
                        loc.get("display_name") or "", tag if tag else p["category"],
                        _num(a.get("salary_min")), _num(a.get("salary_max"))))
    return out


def test_extract_matches_brute_force(spark, data_root):
    for scale in ("sf0.01", "odd"):
        folder = os.path.join(data_root, scale)
        got = feeds.extract_job_adverts(spark, folder).select(
            "run_date", "search_area", "category_pos", "page", "pos", "job_id", "job_title", "company",
            "location", "category", "salary_min", "salary_max").collect()
        expected = brute_force_extract(os.path.join(folder, "job_pages.parquet"))
        assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_transform_keeps_first_per_run_and_nulls_placeholders(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    batch = feeds.transform_job_adverts(spark, folder)
    assert batch.groupBy("job_id", "load_date").count().where("count > 1").count() == 0
    assert batch.where(F.col("company") == "").count() == 0
    assert batch.where(F.col("job_title").contains("<") & F.col("job_title").contains(">")).count() == 0
    extracted = feeds.extract_job_adverts(spark, folder).where("job_id != '' AND job_title != ''")
    assert batch.count() == extracted.select("run_date", "job_id").distinct().count()


def test_explode_job_titles_edge_cases(spark):
    rows = [("f", 1, "Cooks * Chef ** Grill cook"), ("f", 2, "Cooks"), ("f", 3, "* Cooks *"), ("f", 4, "***"),
            ("f", 5, "nan"), ("f", 6, None)]
    df = spark.createDataFrame(rows, "source_file string, line_number long, occupation_title string")
    for c in feeds.PROJECTION_COPIED:
        df = df.withColumn(c, F.lit(None).cast("string"))
    got = [(r.line_number, r.title_pos, r.occupation_title, r.job_title, r.work_experience_in_related_occupation)
           for r in feeds.explode_job_titles_df(df).collect()]
    assert sorted(got) == [(1, 1, "Cooks", "Chef", "0"), (1, 2, "Cooks", "Grill cook", "0"),
                           (2, 1, "Cooks", "Cooks", "0"), (3, 1, "Cooks", "Cooks", "0")]


def test_missing_columns_are_named(spark):
    df = spark.createDataFrame([("x",)], "source_file string")
    try:
        feeds.transform_layoff_notices_df(df)
    except ValueError as exc:
        assert "line_number" in str(exc) and "industry" in str(exc)
    else:
        raise AssertionError("expected a failure")


def test_institution_pages_stop_at_first_empty_page(spark):
    # Made-up college pages: a failed page, an unparseable page, a page without results, a page after it.
    rec = '{"id": %d, "school.name": "N", "latest.completion.completion_rate_4yr_150nt": NaN,' \
          ' "latest.completion.completion_rate_less_than_4yr_150nt": 0.4}'
    pages = [(1, 0, 200, '{"results": [%s, %s]}' % (rec % 1, rec % 2)), (2, 1, 503, None),
             (3, 2, 200, '{"results": [{"id": 3'), (4, 3, 200, '{"metadata": {}}'),
             (5, 4, 200, '{"results": [%s]}' % (rec % 5))]
    df = spark.createDataFrame([(i, "2025-10-01", "q", p, s, "2025-10-01 00:00:00", b) for i, p, s, b in pages],
                               "page_id long, pull_date string, query string, page int, status int,"
                               " fetched_at string, body string")
    df = df.withColumn("pull_date", F.col("pull_date").cast("date"))
    got = feeds.extract_institutions_df(df).select("institution_id", "completion_rate").collect()
    assert sorted(map(tuple, got)) == [(1, 0.4), (2, 0.4)]

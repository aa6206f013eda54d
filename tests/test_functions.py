"""Edge cases of the column expressions, on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from careerscope.functions.dates import parse_iso_date, parse_timestamp_formats
from careerscope.functions.money import completion_rate
from careerscope.functions.numbers import normalize_salary, salary_midpoint, to_float, to_whole_number
from careerscope.functions.places import split_location, state_full_name
from careerscope.functions.text import clean_html, fill_work_experience, nullify_job_placeholder, strip_ws


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_html(spark):
    got = _one(spark, ["<p>R&amp;D</p><p>lead</p>", "&lt;b&gt;Nurse&lt;/b&gt;&nbsp; II", "a < b and c > d",
                       "&amp;lt;", "a <> b", None, " 　 x\t\ny "], clean_html)
    assert got == ["R&Dlead", "Nurse II", "a d", "&lt;", "a b", "", "x y"]


def test_parse_iso_date(spark):
    got = _one(spark, ["2025-12-06T23:30:00-08:00", "2025-12-06T01:00:00Z", "2025", "2025-02-30", "",
                       "20251206", "2025-W49-6", None], parse_iso_date)
    d = dt.date(2025, 12, 6)
    assert got == [d, d, None, None, None, d, None, None]


def test_salaries(spark):
    rows = [(90000.0, 60000.0), (50000.0, 0.0), (None, 70000.0)]
    df = spark.createDataFrame(rows, "lo double, hi double")
    lo, hi = normalize_salary(F.col("lo"), F.col("hi"))
    got = df.select(lo.alias("lo"), hi.alias("hi"), salary_midpoint(lo, hi).alias("m")).collect()
    assert [tuple(r) for r in got] == [(60000.0, 90000.0, 75000.0), (50000.0, 0.0, None), (None, 70000.0, None)]
    assert _one(spark, ["1,000", "2000", "12d", "5e4", " "], lambda c: to_float(c, remove_commas=False)) == [
        None, 2000.0, None, 50000.0, None]


def test_split_location(spark):
    df = spark.createDataFrame([("Austin, Travis County, TX",), ("US",), ("Reno,",), (None,)], "v string")
    city, state = split_location(F.col("v"))
    got = [tuple(r) for r in df.select(city, state).collect()]
    assert got == [("Austin", "Travis County"), ("US", None), ("Reno", ""), (None, None)]


def test_job_placeholders(spark):
    assert _one(spark, [" N/a ", "NAN.0", "Nancy", "", " x "], nullify_job_placeholder) == [
        None, None, "Nancy", None, " x "]


def test_work_experience(spark):
    assert _one(spark, [None, "None", "NULL", "", "5 years or more"], fill_work_experience) == [
        "0", "0", "0", "0", "5 years or more"]


def test_whole_numbers(spark):
    assert _one(spark, ["1,234.5", "-2.5", "3.4", ">=239,200", "N/A", ".5", "—"], to_whole_number) == [
        1235, -3, 3, None, None, 1, None]
    assert _one(spark, [" 1,250 ", "TBD", "50-100", "nan", " 45 "],
                lambda c: to_whole_number(c, strip=True)) == [1250, None, None, None, 45]


def test_timestamps(spark):
    got = _one(spark, ["1/5/2024", "2/30/2024", "2024-01-05", "1/5/24", "2024-01-05 10:11:12", "Unknown"],
               parse_timestamp_formats)
    assert got == [dt.datetime(2024, 1, 5), None, dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5),
                   dt.datetime(2024, 1, 5, 10, 11, 12), None]


def test_completion_and_states(spark):
    df = spark.createDataFrame([(0.0, 0.4), (None, 0.4)], "a double, b double")
    assert [r[0] for r in df.select(completion_rate(F.col("a"), F.col("b"))).collect()] == [0.0, 0.4]
    assert _one(spark, ["CA", "DC", "ca", None, "NY"], state_full_name) == [
        "California", "DC", "ca", None, "New York"]


def test_strip_matches_python(spark):
    samples = ["\x1c a \x1f", " b ", "​c", "\x85d　"]
    assert _one(spark, samples, strip_ws) == [s.strip() for s in samples]

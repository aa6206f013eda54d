"""What the adverts table holds beyond its counts: versions of each advert, and the words that mark a category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from careerscope.operators.dedupe import keep_last
from careerscope.sources.tables import Tables
from careerscope.sources.workspace import written

LISTING = ("job_id", "load_date", "extracted_at")  # what differs between equal listings of an advert


def advert_versions(jobs: DataFrame) -> DataFrame:
    """One row per advert and longest run of load dates with the same values, from ``valid_from`` to ``valid_to``.

    Listings are first folded to one row per advert and set of values, before
    they are shuffled; its dates, at most as many as there were loads, are then
    cut where a load is missing.
    """
    values = [c for c in jobs.columns if c not in LISTING]
    folded = _dated(jobs).groupBy("job_id", *values).agg(
        F.array_sort(F.collect_set(F.struct("load_number", "load_date"))).alias("d"))
    number = lambda i: F.col("d")[i]["load_number"]
    starts = F.filter("d", lambda x, i: (i == 0) | (number(F.greatest(i - 1, F.lit(0))) < x["load_number"] - 1))
    ends = F.filter("d", lambda x, i: (i == F.size("d") - 1) | (
        number(F.least(i + 1, F.size("d") - 1)) > x["load_number"] + 1))
    runs = F.explode(F.arrays_zip(starts.alias("a"), ends.alias("b"))).alias("run")
    return folded.select("*", runs).select(
        "job_id", F.col("run.a.load_date").alias("valid_from"), F.col("run.b.load_date").alias("valid_to"), *values)


def _loads(jobs: DataFrame) -> DataFrame:
    """(load_date, load_number): the dates of all loads, numbered in order; one row a day."""
    return jobs.select("load_date").distinct().select(
        "load_date", F.row_number().over(Window.orderBy("load_date")).alias("load_number"))


def _dated(jobs: DataFrame) -> DataFrame:
    return jobs.join(_loads(jobs), "load_date")


def listings_of_versions(versions: DataFrame, load_dates: DataFrame) -> DataFrame:
    """Each version once for every load date from ``valid_from`` to ``valid_to``: the adverts table, without extracted_at."""
    days = load_dates.agg(F.array_sort(F.collect_set("load_date")).alias("days"))
    inside = F.filter("days", lambda d: d.between(F.col("valid_from"), F.col("valid_to")))
    return versions.crossJoin(F.broadcast(days)).select(  # one-row side: the dates of all loads
        "*", F.explode(inside).alias("load_date")).drop("days", "valid_from", "valid_to")


def _checksum(listings: DataFrame) -> tuple:
    """Number and sum of the hashes of the distinct rows, whatever the order of rows and columns."""
    double = {f.name for f in listings.schema if isinstance(f.dataType, T.DoubleType)}
    # NULLs do not change a hash, so their places are hashed as well; adding 0 makes -0.0 equal to 0.0.
    parts = [p for c in sorted(listings.columns) for p in (F.col(c).isNull(), F.col(c) + 0.0 if c in double else F.col(c))]
    hashes = listings.select(F.xxhash64(*parts).alias("h")).distinct()
    return tuple(hashes.agg(F.count("*"), F.sum(F.col("h").cast("decimal(20,0)"))).first())


def store_advert_versions(jobs: DataFrame) -> DataFrame:
    """The versions of ``jobs`` as a written table; fails if they do not give back the adverts table."""
    versions = written(advert_versions(jobs), "advert-versions")
    if _checksum(listings_of_versions(versions, jobs.select("load_date"))) != _checksum(jobs.drop("extracted_at")):
        raise ValueError("the advert versions do not give back the adverts table")
    return versions


def _distinct_terms() -> Column:
    text = F.concat_ws("\n", "job_title", "description")
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]{2,}"), F.lit(0)), F.lower))


def category_terms(jobs: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` terms of each category that set its adverts apart, by log-likelihood ratio.

    An advert counts once, by its latest listing, and a term once per advert.
    Adverts are counted per category and term before anything is compared, so
    only those counts are shuffled a second time.
    """
    adverts = written(keep_last(jobs.select("job_id", "load_date", "category", "job_title", "description"), ["job_id"],
                                ["load_date", "category", "job_title", "description"]).select(
        "category", _distinct_terms().alias("terms")), "advert-terms")
    sizes = adverts.groupBy("category").agg(F.count("*").alias("size"))
    total = sizes.agg(F.sum("size").alias("total"))
    counts = adverts.select("category", F.explode("terms").alias("term")).groupBy("category", "term").agg(
        F.count("*").alias("adverts"))
    counts = counts.withColumn("everywhere", F.sum("adverts").over(Window.partitionBy("term")))  # a row per category
    counts = counts.join(sizes, "category").crossJoin(F.broadcast(total))  # one-row side
    a, t, c, n = (F.col(x).cast("double") for x in ("adverts", "everywhere", "size", "total"))

    def part(seen: Column, row: Column, column: Column) -> Column:
        return F.when(seen > 0, seen * F.ln(seen * n / (row * column))).otherwise(0.0)

    score = 2 * (part(a, t, c) + part(t - a, t, n - c) + part(c - a, n - t, c) + part(n - c - t + a, n - t, n - c))
    marking = counts.where(a * (n - c) > (t - a) * c).select(
        "category", "term", "adverts", (a / c).alias("share"), score.alias("score"))
    rank = F.row_number().over(Window.partitionBy("category").orderBy(F.desc("score"), "term"))
    return marking.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "category", "rank", "term", "adverts", "share", "score")


def advert_version_history(spark: SparkSession, folder: str) -> DataFrame:
    return store_advert_versions(Tables(spark, folder).job_listings)


def category_skill_terms(spark: SparkSession, folder: str) -> DataFrame:
    return category_terms(Tables(spark, folder).job_listings)


ADVERT_VERSION_HISTORY_SQL = """
WITH d AS (SELECT load_date, row_number() OVER (ORDER BY load_date) AS n FROM (SELECT DISTINCT load_date FROM job_listings)),
j AS (SELECT DISTINCT job_listings.* EXCLUDE (extracted_at), n FROM job_listings JOIN d USING (load_date)),
r AS (SELECT *, n - row_number() OVER (
        PARTITION BY job_id, job_title, company, description, salary_min, salary_max, salary_avg, posting_date, location, city,
                     state, latitude, longitude, category, contract_type, contract_time, redirect_url ORDER BY n) AS run
      FROM j),
v AS (SELECT * EXCLUDE (load_date, n), min(load_date) AS valid_from, max(load_date) AS valid_to FROM r GROUP BY ALL)
SELECT job_id, valid_from, valid_to, * EXCLUDE (job_id, valid_from, valid_to, run) FROM v
"""

CATEGORY_SKILL_TERMS_SQL = r"""
WITH l AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY load_date DESC, category DESC NULLS LAST,
                                        job_title DESC NULLS LAST, description DESC NULLS LAST) AS k FROM job_listings),
j AS (SELECT job_id, category, concat_ws(chr(10), job_title, description) AS txt FROM l WHERE k = 1),
t AS (SELECT DISTINCT job_id, category, lower(unnest(regexp_extract_all(txt, '[\p{L}\p{Nd}]{2,}'))) AS term FROM j),
k AS (SELECT category, term, count(*)::DOUBLE AS a FROM t GROUP BY ALL),
c AS (SELECT k.category, k.term, a, sum(a) OVER (PARTITION BY k.term) AS t, s.c, (SELECT count(*) FROM j)::DOUBLE AS n
      FROM k JOIN (SELECT category, count(*)::DOUBLE AS c FROM j GROUP BY 1) s USING (category)),
o AS (SELECT *, unnest([[a, t, c], [t - a, t, n - c], [c - a, n - t, c], [n - c - t + a, n - t, n - c]]) AS x
      FROM c WHERE a * (n - c) > (t - a) * c),
g AS (SELECT category, term, a, c, 2 * sum(CASE WHEN x[1] > 0 THEN x[1] * ln(x[1] * n / (x[2] * x[3])) ELSE 0 END) AS score
      FROM o GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY round(score, 9) DESC, term) AS rank FROM g)
SELECT category, rank, term, CAST(a AS BIGINT) AS adverts, a / c AS share, score FROM r WHERE rank <= 20
"""

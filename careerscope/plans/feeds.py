"""Feeds: landed pages and CSV rows to typed, cleaned batches.

* job adverts: pages -> one flat row per advert -> the cleaned daily batch;
* college records: pages -> one typed row per record and pull;
* layoff notices and projections: landed CSV rows -> typed rows.

Every step is a column expression or an aggregate over the whole input; the
only Python is the HTML cleaner ``functions.text.clean_html``, which runs
after deduplication, on Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careerscope.functions.dates import parse_iso_date, parse_timestamp_formats
from careerscope.functions.numbers import normalize_salary, salary_midpoint, to_float, to_whole_number
from careerscope.functions.places import split_location
from careerscope.functions.text import (
    clean_html, fill_work_experience, is_na_token, nullify_job_placeholder, nullify_na_tokens,
    nullify_string_columns, strip_ws,
)
from careerscope.operators.dedupe import keep_first, keep_last
from careerscope.sources.pages import (
    advert_count, first_stop_page, institution_columns, parse_advert_page, parse_institution_page,
)
from careerscope.sources.schemas import JOB_LISTINGS, PROJECTION_CSV_FIELDS, WARN_CSV_FIELDS
from careerscope.sources.tables import Tables
from careerscope.sources.workspace import written

JOB_SEQUENCE = ["run_date", "search_area", "category"]


def require_columns(df: DataFrame, required: Iterable[str], what: str = "input") -> DataFrame:
    """Fail naming every missing column."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


# --- job adverts ---------------------------------------------------------------------

def classify_job_pages(job_pages: DataFrame) -> DataFrame:
    """Pages (a page landed twice counted once) with their adverts and position in the sequence.

    Adds ``adverts`` (array or NULL), ``n_adverts``, ``is_empty`` (status 200
    and no adverts) and ``after_stop`` (page later than the sequence's first
    empty page).  Bodies are parsed once, into a table in the shared folder.
    Repeated pages and stop pages are found from its narrow columns and
    joined back; both are small, so adverts are not shuffled.
    """
    parsed = job_pages.withColumn("adverts", parse_advert_page(F.col("body"))).drop("body")
    parsed = parsed.withColumn("n_adverts", advert_count(F.col("adverts")))
    parsed = parsed.withColumn("is_empty", (F.col("status") == 200) & (F.col("n_adverts") == 0))
    parsed = written(parsed.withColumn("__copy", F.monotonically_increasing_id()), "parsed_pages")
    stops = first_stop_page(parsed, JOB_SEQUENCE, F.col("is_empty"))
    repeated = parsed.groupBy(F.col("page_id").alias("__page_id")).agg(
        F.min("__copy").alias("__first"), F.count("*").alias("__copies")).where("__copies > 1")
    once = parsed.join(repeated, F.col("page_id").eqNullSafe(F.col("__page_id")), "left").where(
        "__first is null or __copy = __first").drop("__copy", "__page_id", "__first", "__copies")
    out = once.join(stops, JOB_SEQUENCE, "left")
    after = F.coalesce(F.col("page") > F.col("__stop_page"), F.lit(False))
    return out.withColumn("after_stop", after).drop("__stop_page")


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def extract_job_adverts_df(job_pages: DataFrame) -> DataFrame:
    """One flat row per advert of the used pages, keyed by (run_date, search_area, category_pos, page, pos)."""
    p = classify_job_pages(job_pages)
    return flat_adverts(p.where((F.col("status") == 200) & (F.col("n_adverts") > 0) & ~F.col("after_stop")))


def flat_adverts(pages: DataFrame) -> DataFrame:
    """One row per advert of parsed pages."""
    ex = pages.select("run_date", "search_area", "category_pos", "page", "category", F.posexplode("adverts").alias("pos", "a"))
    return ex.select("run_date", "search_area", "category_pos", "page", F.col("pos").cast("int").alias("pos"),
                     *advert_columns())


def advert_columns() -> list[Column]:
    """The flat columns of a parsed advert ``a`` that was found under the requested ``category``."""
    raw_cat = F.col("a.category")
    tag = F.when(raw_cat.startswith("{"), F.get_json_object(raw_cat, "$.tag")).otherwise(raw_cat)
    return [
        _text(F.col("a.id")).alias("job_id"),
        _text(F.col("a.title")).alias("job_title"),
        _text(F.col("a.company.display_name")).alias("company"),
        _text(F.col("a.description")).alias("description"),
        _text(F.col("a.created")).alias("posting_text"),
        _text(F.col("a.location.display_name")).alias("location"),
        F.coalesce(F.nullif(tag, F.lit("")), F.col("category")).alias("category"),
        to_float(F.col("a.salary_min"), remove_commas=False).alias("salary_min"),
        to_float(F.col("a.salary_max"), remove_commas=False).alias("salary_max"),
        _text(F.col("a.contract_type")).alias("contract_type"),
        _text(F.col("a.contract_time")).alias("contract_time"),
        F.col("a.latitude").alias("latitude"),
        F.col("a.longitude").alias("longitude"),
        _text(F.col("a.redirect_url")).alias("redirect_url"),
    ]


def keep_first_advert_per_run(extracted: DataFrame) -> DataFrame:
    """Drop empty ids and titles, then keep each run's first row per job_id in arrival order."""
    valid = extracted.where((F.col("job_id") != "") & (F.col("job_title") != ""))
    return keep_first(valid, ["run_date", "job_id"], ["category_pos", "search_area", "page", "pos"])


def clean_adverts(kept: DataFrame, loaded_at=None) -> DataFrame:
    """Typed, cleaned adverts in the adverts table's columns, before placeholder NULL-ing."""
    lo, hi = normalize_salary(F.col("salary_min"), F.col("salary_max"))
    city, state = split_location(F.col("location"))
    stamp = F.localtimestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp_ntz")
    out = kept.select(
        "job_id", F.col("run_date").alias("load_date"),
        clean_html(F.col("job_title")).alias("job_title"),
        clean_html(F.col("company")).alias("company"),
        clean_html(F.col("description")).alias("description"),
        lo.alias("salary_min"), hi.alias("salary_max"),
        salary_midpoint(lo, hi).alias("salary_avg"),
        parse_iso_date(F.col("posting_text")).alias("posting_date"),
        stamp.alias("extracted_at"),
        "location", city.alias("city"), state.alias("state"),
        "latitude", "longitude", "category", "contract_type", "contract_time", "redirect_url",
    )
    return out.select(JOB_LISTINGS.fieldNames())


def transform_job_adverts_df(job_pages: DataFrame, loaded_at=None) -> DataFrame:
    return advert_batch(extract_job_adverts_df(job_pages), loaded_at)


def advert_batch(extracted: DataFrame, loaded_at=None) -> DataFrame:
    """The cleaned, deduplicated daily batch, one row per (job_id, load_date)."""
    return typed_adverts(keep_first_advert_per_run(extracted), loaded_at)


def typed_adverts(kept: DataFrame, loaded_at=None) -> DataFrame:
    """Cleaned adverts with placeholders as NULL."""
    return nullify_string_columns(clean_adverts(kept, loaded_at), nullify_job_placeholder)


def job_batch_profile_df(job_pages: DataFrame) -> DataFrame:
    """Per run: rows before and after deduplication, salaries, companies, categories, posting range."""
    extracted = extract_job_adverts_df(job_pages)
    before = extracted.where((F.col("job_id") != "") & (F.col("job_title") != "")).groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows_before"))
    kept = clean_adverts(keep_first_advert_per_run(extracted))
    after = kept.groupBy(F.col("load_date").alias("run_date")).agg(
        F.count(F.lit(1)).alias("rows_kept"),
        F.count("salary_avg").alias("rows_with_salary"),
        F.count_distinct("company").alias("distinct_companies"),
        F.count_distinct("category").alias("distinct_categories"),
        F.min("posting_date").alias("earliest_posting"),
        F.max("posting_date").alias("latest_posting"),
    )
    out = before.join(after, "run_date")
    return out.select("run_date", "rows_before", "rows_kept",
                      (F.col("rows_before") - F.col("rows_kept")).alias("duplicates_removed"),
                      "rows_with_salary", "distinct_companies", "distinct_categories",
                      "earliest_posting", "latest_posting")


def job_page_fetch_health_df(job_pages: DataFrame) -> DataFrame:
    """Per run and category: pages landed, failed, unusable, used, ignored after the stop, adverts."""
    p = classify_job_pages(job_pages)
    ok = F.col("status") == 200
    used = ok & (F.col("n_adverts") > 0) & ~F.col("after_stop")
    return p.groupBy("run_date", "category").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(~ok | F.col("status").isNull()).alias("failed"),
        F.count_if(F.col("is_empty")).alias("empty_or_bad"),
        F.count_if(used).alias("used"),
        F.count_if(ok & (F.col("n_adverts") > 0) & F.col("after_stop")).alias("ignored_after_stop"),
        F.sum(F.when(used, F.col("n_adverts")).otherwise(0)).cast("bigint").alias("adverts"),
    )


def split_strict_adverts(extracted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid and rejected adverts: id, title, company, location and category must be non-empty."""
    required = ["job_id", "job_title", "company", "location", "category"]
    ok = None
    for c in required:
        cond = F.col(c).isNotNull() & (F.col(c) != "")
        ok = cond if ok is None else ok & cond
    return extracted.where(ok), extracted.where(~ok)


def strict_advert_validation_df(job_pages: DataFrame) -> DataFrame:
    return strict_counts(extract_job_adverts_df(job_pages))


def strict_counts(extracted: DataFrame) -> DataFrame:
    """Valid and rejected adverts per run, and why they were rejected."""
    valid, rejected = split_strict_adverts(extracted)
    v = valid.groupBy("run_date").agg(F.count(F.lit(1)).alias("valid_count"))
    r = rejected.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rejected_count"),
        F.count_if(F.coalesce(F.col("company"), F.lit("")) == "").alias("missing_company"),
        F.count_if(F.coalesce(F.col("location"), F.lit("")) == "").alias("missing_location"),
    )
    zero = F.lit(0).cast("bigint")
    out = v.join(r, "run_date", "full")
    return out.select("run_date", *[F.coalesce(c, zero).alias(c) for c in
                                    ("valid_count", "rejected_count", "missing_company", "missing_location")])


def job_extract_manifest_df(extracted: DataFrame) -> DataFrame:
    return extracted.groupBy("run_date").agg(F.count(F.lit(1)).alias("total_jobs_extracted"))


# --- college records ------------------------------------------------------------------

def extract_institutions_df(institution_pages: DataFrame) -> DataFrame:
    """One typed row per record, per pull, stopping at the first parsed page without results.

    Pages with a status other than 200 and bodies that are not valid JSON are
    skipped; they do not end the pull.
    """
    p = institution_pages.where(F.col("status") == 200).withColumn("j", parse_institution_page(F.col("body")))
    p = p.drop("body")
    invalid = F.col("j._corrupt_record").isNotNull() & F.col("j.results").isNull()
    p = p.where(~invalid).withColumn("n", F.coalesce(F.array_size("j.results"), F.lit(0)))
    stops = first_stop_page(p, ["pull_date"], F.col("n") == 0)
    used = p.join(stops, "pull_date", "left").where(
        (F.col("n") > 0) & (F.col("__stop_page").isNull() | (F.col("page") < F.col("__stop_page"))))
    ex = used.select("pull_date", "page", F.posexplode("j.results").alias("pos", "r"))
    return ex.select("pull_date", "page", F.col("pos").cast("int").alias("pos"), *institution_columns(F.col("r")))


def institution_batches(extracted: DataFrame) -> DataFrame:
    """Per pull, one row per institution id: the last by (page, pos)."""
    return keep_last(extracted, ["pull_date", "institution_id"], ["page", "pos"])


# --- layoff notices ----------------------------------------------------------------------

WARN_TEXT = ("state", "company", "city", "closure_layoff", "layoffduration", "region", "county", "industry")


def transform_layoff_notices_df(warn_notices: DataFrame) -> DataFrame:
    """Placeholders to NULL, worker counts to whole numbers, dates by an explicit format list."""
    require_columns(warn_notices, ["source_file", "line_number", "landed_at", *WARN_CSV_FIELDS], "layoff notices")
    n = nullify_string_columns(warn_notices, nullify_na_tokens, list(WARN_CSV_FIELDS))
    return n.select(
        "source_file", "line_number", "landed_at", "state", "company", "city",
        to_whole_number(F.col("number_of_workers"), strip=True).alias("number_of_workers"),
        parse_timestamp_formats(F.col("warn_received_date")).alias("warn_received_date"),
        parse_timestamp_formats(F.col("effective_date")).alias("effective_date"),
        "closure_layoff", "layoffduration", "region", "county", "industry",
    )


def layoff_notice_amendments_df(notices: DataFrame) -> DataFrame:
    """Keys filed on two or more lines, with the first and last worker count by landing order."""
    order = F.struct("landed_at", "source_file", "line_number")
    keyed = notices.where(F.col("company").isNotNull() & F.col("effective_date").isNotNull()
                          & F.col("state").isNotNull())
    g = keyed.groupBy("company", "effective_date", "state").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("source_file").alias("files"),
        F.count_distinct("number_of_workers").alias("distinct_counts"),
        F.min_by("number_of_workers", order).alias("first_count"),
        F.max_by("number_of_workers", order).alias("last_count"),
    )
    return g.where(F.col("lines") >= 2)


# --- projections ---------------------------------------------------------------------------

PROJECTION_COPIED = [c for c in PROJECTION_CSV_FIELDS if c not in ("occupation_title",)]


def explode_job_titles_df(projection_rows: DataFrame) -> DataFrame:
    """One row per job title of each starred title list, the occupation first.

    'Cooks * Chef ** Grill cook' gives (Cooks, Chef) and (Cooks, Grill cook);
    a lone part is both occupation and job title; NULL, NA tokens and lists of
    only separators give no rows.
    """
    require_columns(projection_rows, ["source_file", "line_number", *PROJECTION_CSV_FIELDS], "projection rows")
    title = F.col("occupation_title")
    parts = F.filter(F.transform(F.split(title, r"\*"), lambda x: strip_ws(x)), lambda x: x != "")
    parts = F.when(title.isNotNull() & ~is_na_token(title), parts)
    with_parts = projection_rows.withColumn("__parts", parts).where(F.size("__parts") > 0)
    titles = F.when(F.size("__parts") > 1, F.slice("__parts", 2, F.size("__parts") - 1)).otherwise(F.col("__parts"))
    ex = with_parts.select("*", F.posexplode(titles).alias("__pos", "job_title"))
    cols = [F.col("source_file"), F.col("line_number"), (F.col("__pos") + 1).cast("int").alias("title_pos"),
            F.col("__parts")[0].alias("occupation_title"), F.col("job_title")]
    for c in PROJECTION_COPIED:
        v = F.col(c)
        if c == "work_experience_in_related_occupation":
            v = fill_work_experience(v)
        cols.append(v.alias(c))
    return ex.select(cols)


# --- runners -------------------------------------------------------------------------------

def extract_job_adverts(spark: SparkSession, folder: str) -> DataFrame:
    return extract_job_adverts_df(Tables(spark, folder).job_pages)


def transform_job_adverts(spark: SparkSession, folder: str) -> DataFrame:
    return transform_job_adverts_df(Tables(spark, folder).job_pages)


def job_batch_profile(spark: SparkSession, folder: str) -> DataFrame:
    return job_batch_profile_df(Tables(spark, folder).job_pages)


def job_page_fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    return job_page_fetch_health_df(Tables(spark, folder).job_pages)


def strict_advert_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per run; the rejected adverts themselves are written to ``rejected_adverts-*`` in the shared folder."""
    extracted = written(extract_job_adverts_df(Tables(spark, folder).job_pages), "extracted_adverts")
    written(split_strict_adverts(extracted)[1], "rejected_adverts")
    return strict_counts(extracted)


def extract_institutions(spark: SparkSession, folder: str) -> DataFrame:
    return extract_institutions_df(Tables(spark, folder).institution_pages)


def transform_layoff_notices(spark: SparkSession, folder: str) -> DataFrame:
    return transform_layoff_notices_df(Tables(spark, folder).warn_notices)


def layoff_notice_amendments(spark: SparkSession, folder: str) -> DataFrame:
    return layoff_notice_amendments_df(transform_layoff_notices_df(Tables(spark, folder).warn_notices))


def explode_job_titles(spark: SparkSession, folder: str) -> DataFrame:
    return explode_job_titles_df(Tables(spark, folder).projection_rows)

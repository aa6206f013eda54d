"""Landed API responses to records.

The HTTP fetchers are outside this library: responses land as rows of a table
(one row per page, with its status and body text) and are parsed here with
declared JSON schemas, so a page is read by whichever task holds it and no
response passes through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, D = T.StringType(), T.LongType(), T.DoubleType()

# One advert of the job-board API.  Fields that may be numbers or text are
# declared STRING (Spark keeps a number's text, and an object's JSON text),
# so nothing is lost before the explicit coercions.
ADVERT = T.StructType([
    T.StructField("id", S), T.StructField("title", S), T.StructField("description", S),
    T.StructField("created", S),
    T.StructField("company", T.StructType([T.StructField("display_name", S)])),
    T.StructField("location", T.StructType([T.StructField("display_name", S)])),
    T.StructField("category", S), T.StructField("salary_min", S), T.StructField("salary_max", S),
    T.StructField("contract_type", S), T.StructField("contract_time", S),
    T.StructField("latitude", D), T.StructField("longitude", D), T.StructField("redirect_url", S),
])
ADVERT_PAGE = T.StructType([T.StructField("results", T.ArrayType(ADVERT))])
ADVERT_ARRAY = T.ArrayType(ADVERT)

# College records are flat objects whose keys contain dots: (key, column, type).
INSTITUTION_FIELDS = (
    ("id", "institution_id", L),
    ("school.name", "institution_name", S),
    ("school.state", "state", S),
    ("school.city", "city", S),
    ("school.zip", "zip_code", S),
    ("school.region_id", "region_id", L),
    ("school.school_url", "website", S),
    ("school.degrees_awarded.predominant", "school_type", L),
    ("school.ownership", "ownership", L),
    ("latest.student.size", "student_size", L),
    ("latest.admissions.admission_rate.overall", "admission_rate", D),
    ("latest.cost.tuition.in_state", "tuition_in_state", D),
    ("latest.cost.tuition.out_of_state", "tuition_out_of_state", D),
    ("latest.cost.avg_net_price.overall", "avg_net_price", D),
    ("latest.cost.avg_net_price.consumer.overall_median", "federal_grants", D),
    ("latest.cost.avg_net_price.consumer.median_by_pred_degree", "loans_amount", D),
    ("latest.earnings.10_yrs_after_entry.median", "earnings_10yrs", D),
    ("latest.earnings.6_yrs_after_entry.median", "earnings_6yrs", D),
    ("latest.aid.median_debt.completers.overall", "median_debt", D),
)
COMPLETION_4YR = "latest.completion.completion_rate_4yr_150nt"
COMPLETION_SHORTER = "latest.completion.completion_rate_less_than_4yr_150nt"

INSTITUTION_RECORD = T.StructType(
    [T.StructField(k, t) for k, _, t in INSTITUTION_FIELDS]
    + [T.StructField(COMPLETION_4YR, D), T.StructField(COMPLETION_SHORTER, D)]
)
INSTITUTION_PAGE = T.StructType([
    T.StructField("results", T.ArrayType(INSTITUTION_RECORD)),
    T.StructField("_corrupt_record", S),
])


def parse_advert_page(body: Column) -> Column:
    """The adverts of a page body: ``{results: [...]}`` or a bare array; NULL otherwise.

    The schema is chosen by the first character, so an object without
    ``results`` does not turn into a one-element array.
    """
    is_array = body.rlike(r"^\s*\[")
    is_object = body.rlike(r"^\s*\{")
    return (
        F.when(is_array, F.from_json(body, ADVERT_ARRAY))
        .when(is_object, F.from_json(body, ADVERT_PAGE).getField("results"))
    )


def advert_count(adverts: Column) -> Column:
    return F.coalesce(F.array_size(adverts), F.lit(0))


def parse_institution_page(body: Column) -> Column:
    """Struct of ``results`` and ``_corrupt_record`` (set when the text is not valid JSON)."""
    return F.from_json(body, INSTITUTION_PAGE, {"columnNameOfCorruptRecord": "_corrupt_record"})


def without_nan(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def institution_columns(rec: Column) -> list[Column]:
    """Typed institution columns of one record; NaN and missing keys give NULL."""
    out = []
    for key, name, t in INSTITUTION_FIELDS:
        v = rec.getField(key)
        out.append((without_nan(v) if isinstance(t, T.DoubleType) else v).alias(name))
    four = without_nan(rec.getField(COMPLETION_4YR))
    shorter = without_nan(rec.getField(COMPLETION_SHORTER))
    out.append(F.coalesce(four, shorter).alias("completion_rate"))
    return out


def first_stop_page(pages: DataFrame, keys: list[str], is_stop: Column, page: str = "page") -> DataFrame:
    """Per sequence, the least page number at which the sequence stops (NULL if never)."""
    return pages.groupBy(*keys).agg(F.min(F.when(is_stop, F.col(page))).alias("__stop_page"))

"""Declared schemas of the landed feeds and the warehouse tables.

Schemas are declared, never inferred; names are lower case.  Length limits
are the declared text limits that the constraint check enforces (Parquet does
not enforce them).
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()
DT, TS = T.DateType(), T.TimestampNTZType()


def _struct(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


JOB_PAGES = _struct(
    ("page_id", L), ("run_date", DT), ("search_area", S), ("category", S),
    ("category_pos", I), ("page", I), ("status", I), ("fetched_at", TS), ("body", S),
)

JOB_LISTINGS = _struct(
    ("job_id", S), ("load_date", DT), ("job_title", S), ("company", S), ("description", S),
    ("salary_min", D), ("salary_max", D), ("salary_avg", D), ("posting_date", DT),
    ("extracted_at", TS), ("location", S), ("city", S), ("state", S), ("latitude", D),
    ("longitude", D), ("category", S), ("contract_type", S), ("contract_time", S),
    ("redirect_url", S),
)

INSTITUTION_PAGES = _struct(
    ("page_id", L), ("pull_date", DT), ("query", S), ("page", I), ("status", I),
    ("fetched_at", TS), ("body", S),
)

INSTITUTION_VALUES = _struct(
    ("institution_id", L), ("institution_name", S), ("state", S), ("city", S), ("zip_code", S),
    ("region_id", L), ("website", S), ("school_type", L), ("ownership", L), ("student_size", L),
    ("admission_rate", D), ("tuition_in_state", D), ("tuition_out_of_state", D),
    ("avg_net_price", D), ("federal_grants", D), ("loans_amount", D), ("earnings_10yrs", D),
    ("earnings_6yrs", D), ("median_debt", D), ("completion_rate", D),
)

INSTITUTIONS = T.StructType(INSTITUTION_VALUES.fields + [T.StructField("load_timestamp", TS, True)])

WARN_CSV_FIELDS = (
    "state", "company", "city", "number_of_workers", "warn_received_date", "effective_date",
    "closure_layoff", "layoffduration", "region", "county", "industry",
)

WARN_NOTICES = _struct(
    ("source_file", S), ("line_number", L), ("landed_at", TS), *[(c, S) for c in WARN_CSV_FIELDS]
)

WARN_EVENTS = _struct(
    ("state", S), ("company", S), ("city", S), ("number_of_workers", L),
    ("warn_received_date", TS), ("effective_date", TS), ("closure_layoff", S),
    ("layoffduration", S), ("region", S), ("county", S), ("industry", S), ("load_timestamp", TS),
)

PROJECTION_MEASURES = (
    "employment_2024", "employment_2034", "employment_change_2024_2034",
    "employment_percent_change_2024_2034", "occupational_openings_2024_2034_annual_avg",
    "median_annual_wage_2024",
)

PROJECTION_CSV_FIELDS = (
    "occupation_title", "occupation_code", *PROJECTION_MEASURES, "typical_entry_level_education",
    "education_code", "work_experience_in_related_occupation", "workex_code",
    "typical_on_the_job_training", "tr_code",
)

PROJECTION_ROWS = _struct(
    ("source_file", S), ("line_number", L), ("landed_at", TS), *[(c, S) for c in PROJECTION_CSV_FIELDS]
)

EMPLOYMENT_PROJECTIONS = _struct(
    ("occupation_title", S), ("job_title", S), ("occupation_code", S),
    *[(c, S) for c in PROJECTION_MEASURES],
    ("typical_entry_level_education", S), ("education_code", S),
    ("work_experience_in_related_occupation", S), ("workex_code", S),
    ("typical_on_the_job_training", S), ("tr_code", S), ("load_timestamp", TS),
)

CATEGORY_GROUPS = _struct(("category", S), ("occupation_group", S))
INDUSTRY_GROUPS = _struct(("industry", S), ("occupation_group", S))
TITLE_GROUPS = _struct(("occupation_title", S), ("occupation_group", S))

TABLES = {
    "job_pages": JOB_PAGES,
    "job_listings": JOB_LISTINGS,
    "institution_pages": INSTITUTION_PAGES,
    "institutions": INSTITUTIONS,
    "warn_notices": WARN_NOTICES,
    "warn_events": WARN_EVENTS,
    "projection_rows": PROJECTION_ROWS,
    "employment_projections": EMPLOYMENT_PROJECTIONS,
    "category_groups": CATEGORY_GROUPS,
    "industry_groups": INDUSTRY_GROUPS,
    "title_groups": TITLE_GROUPS,
}

# Declared text limits of the adverts table, in characters.
JOB_LENGTH_LIMITS = {
    "job_id": 255, "city": 255, "category": 255,
    "job_title": 500, "company": 500, "location": 500,
    "state": 100, "contract_type": 100, "contract_time": 100,
}
JOB_NOT_NULL = ("job_id", "load_date", "job_title", "company", "category")
JOB_KEY = ("job_id", "load_date")
INSTITUTION_KEY = ("institution_id",)
LAYOFF_KEY = ("company", "effective_date", "state")
PROJECTION_KEY = ("occupation_code", "job_title")

# Column comments of the raw tables, written into the DDL.
COMMENTS = {
    "job_id": "the job board's id of the advert; one row per load date",
    "category": "category of the advert, else the one requested",
    "federal_grants": "median net price (consumer overall median), as the feed maps it",
    "loans_amount": "median net price by predominant degree, as the feed maps it",
    "load_date": "run date of the daily load; partition column",
    "salary_avg": "mean of salary_min and salary_max when both are non-zero",
}


def ddl(schema: T.StructType) -> str:
    """Column list for CREATE TABLE, with comments where declared."""
    cols = []
    for f in schema.fields:
        text = f"`{f.name}` {f.dataType.simpleString()}"
        if f.name in COMMENTS:
            text += " COMMENT '" + COMMENTS[f.name].replace("'", "\\'") + "'"
        cols.append(text)
    return ", ".join(cols)

"""Applying each load to whatever landed since the last run, and the nightly refresh.

Every feed is a file stream over its landing folder with an ``availableNow``
trigger: a run processes the files that landed since the previous run and
stops.  The stream's checkpoint records which files were taken, so a stopped
run resumes; the batch it was in is loaded again, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careerscope.operators.quality import CheckFailed
from careerscope.plans import history, loads, model_tests, models
from careerscope.sources.schemas import (
    EMPLOYMENT_PROJECTIONS, INSTITUTION_PAGES, INSTITUTIONS, JOB_LISTINGS, PROJECTION_ROWS, WARN_EVENTS, WARN_NOTICES,
)
from careerscope.sources.tables import read_parquet_table
from careerscope.streaming.jobs import landed_stream, run_available, stream_job_pages_into

TABLES = {"job_listings": JOB_LISTINGS, "institutions": INSTITUTIONS, "warn_events": WARN_EVENTS,
          "employment_projections": EMPLOYMENT_PROJECTIONS}


def _load_layoffs(spark, batch, table, work_dir):
    return loads.load_layoffs_into(spark, batch, table, work_dir, null_safe=True)


FEEDS = {  # feed: (landing schema, table, load)
    "institution_pages": (INSTITUTION_PAGES, "institutions", loads.load_institutions_into),
    "warn_notices": (WARN_NOTICES, "warn_events", _load_layoffs),
    "projection_rows": (PROJECTION_ROWS, "employment_projections", loads.load_projections_into),
}


def _table(spark: SparkSession, warehouse: str, name: str, other_adverts: DataFrame | None) -> DataFrame:
    table = read_parquet_table(spark, f"{warehouse}/{name}", TABLES[name])
    return table.unionByName(other_adverts) if name == "job_listings" and other_adverts is not None else table


def load_landed_increments_into(spark: SparkSession, landing_root: str, warehouse: str, work_dir: str,
                                files_per_batch: int | None = None, other_adverts: DataFrame | None = None) -> DataFrame:
    """Run each feed's load over its newly landed files; return (feed, table_name, rejected, table_rows).

    A feed lands in ``landing_root`` under its name.  A batch that fails a
    check, such as an empty pull, leaves its table as it was and is counted
    as rejected; the stream goes on with the next one.  ``other_adverts`` are
    those of load dates that are kept outside the warehouse, as no page is
    from them; they count as rows of the table.
    """
    stream_job_pages_into(spark, f"{landing_root}/job_pages*", f"{warehouse}/job_listings", f"{work_dir}/job_pages",
                          files_per_batch)
    rejected = dict.fromkeys(("job_pages", *FEEDS), 0)
    for feed, (schema, table, load) in FEEDS.items():
        def process(batch: DataFrame, number: int, feed=feed, table=table, load=load) -> None:
            try:
                load(spark, batch, f"{warehouse}/{table}", f"{work_dir}/{feed}/batch-{number}")
            except CheckFailed:
                rejected[feed] += 1

        stream = landed_stream(spark, f"{landing_root}/{feed}*", schema, files_per_batch)
        run_available(stream.writeStream.foreachBatch(process), f"{work_dir}/{feed}/checkpoint")
    tables = {"job_pages": "job_listings"} | {feed: x[1] for feed, x in FEEDS.items()}
    rows = [(feed, table, rejected[feed], _table(spark, warehouse, table, other_adverts).count())
            for feed, table in tables.items()]
    return spark.createDataFrame(rows, "feed string, table_name string, rejected int, table_rows long")


def nightly_refresh_into(spark: SparkSession, landing_root: str, warehouse: str, lookups_folder: str,
                         work_dir: str, enforce_tests: bool = False, other_adverts: DataFrame | None = None) -> DataFrame:
    """Loads, then the mart and the institution history, then the data tests (their results returned).

    Runs of successive nights share ``warehouse`` and ``work_dir``: the loads
    take what landed since, the mart is rebuilt, the history grows by the
    pulls it lacks, and the tests read the tables as published.  The mart and
    the tests take ``other_adverts``, of load dates kept outside the
    warehouse, with the table.
    """
    load_landed_increments_into(spark, landing_root, warehouse, f"{work_dir}/loads", other_adverts=other_adverts)
    inputs = [_table(spark, warehouse, t, other_adverts)
              for t in ("institutions", "job_listings", "warn_events", "employment_projections")]
    inputs += [spark.read.parquet(f"{lookups_folder}/{t}_groups.parquet") for t in ("category", "industry", "title")]
    models.roi_outlook_mart_df(*inputs).write.mode("overwrite").parquet(f"{warehouse}/roi_outlook_mart")
    pages = spark.read.schema(INSTITUTION_PAGES).parquet(f"{landing_root}/institution_pages*")
    history.snapshot_pulls(spark, pages, f"{warehouse}/institution_history")
    results = model_tests.run_model_tests_df(*inputs, mart=spark.read.parquet(f"{warehouse}/roi_outlook_mart"))
    return model_tests.enforce(results) if enforce_tests else results

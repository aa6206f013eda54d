"""Publishing merged tables: what a stop leaves, and what a merge rewrites."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from careerscope.plans import loads
from careerscope.sources import writers
from careerscope.sources.schemas import EMPLOYMENT_PROJECTIONS, INSTITUTIONS, WARN_EVENTS
from careerscope.sources.tables import Tables, read_parquet_table

STAMP = dt.datetime(2026, 1, 1)
LOADS = {"institutions": (INSTITUTIONS, "institution_pages", loads.load_institutions_into),
         "warn_events": (WARN_EVENTS, "warn_notices", loads.load_layoffs_into),
         "employment_projections": (EMPLOYMENT_PROJECTIONS, "projection_rows", loads.load_projections_into)}


def _rows(df):
    return sorted(map(str, df.collect()))


def _stopping(staged, path, partition_by):
    """Publishes rows of which the last ones fail, as if the job had been killed while it wrote."""
    last = staged.withColumn("number", F.monotonically_increasing_id()).agg(F.max("number")).first()[0]
    first = staged.columns[0]
    fails = staged.withColumn(first, F.when(F.monotonically_increasing_id() == last, F.raise_error(F.lit("stopped"))).otherwise(
        F.col(first)))
    writers.publish(fails, path, partition_by)


@pytest.mark.parametrize("bucketed", [True, False])
@pytest.mark.parametrize("name", LOADS)
def test_a_stopped_publish_keeps_all_rows_and_can_be_repeated(spark, sf0001, tmp_path, monkeypatch, name, bucketed):
    schema, feed, load = LOADS[name]
    given, table = getattr(Tables(spark, sf0001), name), f"{tmp_path}/{name}"
    loads.restore(given, schema, table, key=loads.TABLE_KEYS[name] if bucketed else ())
    loads.restore(given, schema, f"{tmp_path}/whole", key=loads.TABLE_KEYS[name])
    batch = getattr(Tables(spark, sf0001), feed)
    with monkeypatch.context() as m:
        m.setattr(loads, "publish", _stopping)
        with pytest.raises(Exception, match="stopped"):
            load(spark, batch, table, f"{tmp_path}/work", STAMP)
    assert _rows(read_parquet_table(spark, table, schema)) == _rows(given.select(schema.fieldNames()))
    again = load(spark, batch, table, f"{tmp_path}/work", STAMP).table
    assert _rows(again) == _rows(load(spark, batch, f"{tmp_path}/whole", f"{tmp_path}/work", STAMP).table)


def _files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_a_merge_leaves_the_files_of_other_buckets(spark, sf0001, tmp_path):
    t, table = Tables(spark, sf0001), f"{tmp_path}/events"
    loads.restore(t.warn_events, WARN_EVENTS, table, key=loads.TABLE_KEYS["warn_events"])
    before, one = _files(table), t.warn_notices.where("company is not null").limit(1)
    loads.load_layoffs_into(spark, one, table, f"{tmp_path}/work")
    after = _files(table)
    touched = {os.path.dirname(f) for f in before ^ after}
    assert len(touched) == 1 and len(before & after) >= len(before) - 1

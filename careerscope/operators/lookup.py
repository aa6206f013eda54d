"""Mapping raw values to occupation groups through the hand-kept lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careerscope import OTHER_GROUP


def map_occupation_group(
    df: DataFrame, lookup: DataFrame, key: str, lookup_key: str | None = None,
    group_col: str = "occupation_group",
) -> DataFrame:
    """Left equi-join on the exact, case-sensitive key; misses and NULL keys get 'Other / Unmapped'.

    A key listed n times in the lookup gives n rows.  The lookups are small
    taxonomies, so the planner broadcasts them when their size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffled join
    otherwise; a hot raw value therefore never lands on a single reducer.
    """
    lk = lookup.select(
        F.col(lookup_key or key).alias("__lookup_key"), F.col(group_col).alias("__lookup_group")
    )
    joined = df.join(lk, df[key] == lk["__lookup_key"], "left")
    return joined.withColumn(group_col, F.coalesce(F.col("__lookup_group"), F.lit(OTHER_GROUP))).drop(
        "__lookup_key", "__lookup_group"
    )

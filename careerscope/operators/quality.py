"""Data-quality checks: NULLs, uniqueness, accepted values, declared constraints, row counts.

Checks are aggregates over whole tables; each returns failure counts rather
than rows, so its result is small whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


class CheckFailed(RuntimeError):
    """Raised when a load's checks fail; the target is left as it was."""


def not_null_failures(df: DataFrame, cols: Sequence[str]) -> dict[str, int]:
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    return {c: int(row[c]) for c in cols}


def unique_failures(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Number of distinct non-NULL key values that occur in more than one row (one-row DataFrame)."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    keyed = df.where(cond)
    return keyed.groupBy(*cols).count().where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("failures"))


def accepted_values_failures(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    return df.agg(F.count_if(F.col(col).isNotNull() & ~F.col(col).isin(*values)).alias("failures"))


def constraint_violations(df: DataFrame, not_null: Sequence[str], max_lengths: Mapping[str, int]):
    """Sorted, distinct violation names per row: ``not_null:<col>`` and ``length:<col>``."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in not_null]
    checks += [F.when(F.length(F.col(c)) > n, F.lit(f"length:{c}")) for c, n in max_lengths.items()]
    return F.array_sort(F.array_distinct(F.filter(F.array(*checks), lambda x: x.isNotNull())))


def split_by_constraints(df: DataFrame, not_null: Sequence[str], max_lengths: Mapping[str, int]):
    """Valid rows and rejected rows (the latter with a ``violations`` array)."""
    marked = df.withColumn("violations", constraint_violations(df, not_null, max_lengths))
    valid = marked.where(F.size("violations") == 0).drop("violations")
    rejected = marked.where(F.size("violations") > 0)
    return valid, rejected


def write_observed(df: DataFrame, writer_call, name: str) -> int:
    """Run a write and return the number of rows it wrote, observed during the write itself."""
    obs = Observation(name)
    writer_call(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


def require_rows(count: int, stage: str) -> None:
    if count <= 0:
        raise CheckFailed(f"{stage} is empty")

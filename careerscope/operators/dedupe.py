"""Keeping one row per key by an explicit order.

Both operators are aggregates (``min_by`` / ``max_by`` over a struct of the
remaining columns), so Spark combines map-side before the shuffle: a key that
holds a third of all rows is reduced to one row per map task before it
reaches a reducer, unlike a ``row_number`` window, which sorts the whole key
in one task.  NULL key parts group together.  The order must be total for the
result to be deterministic; callers pass a tie-breaker such as a position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_struct(order: Sequence[str | Column]) -> Column:
    return F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])


def _keep(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], pick) -> DataFrame:
    rest = [c for c in df.columns if c not in keys]
    packed = pick(F.struct(*[F.col(c) for c in rest]), _order_struct(order)).alias("__kept")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*[F.col(k) for k in keys], *[F.col(f"__kept.{c}").alias(c) for c in rest]).select(
        *df.columns
    )


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the least by ``order``."""
    return _keep(df, keys, order, F.min_by)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the greatest by ``order``."""
    return _keep(df, keys, order, F.max_by)

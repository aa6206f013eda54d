"""Numeric parsing and salary expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from careerscope.functions.text import strip_ws

# A plain decimal number: optional sign, digits with an optional fraction, or
# a bare fraction, optionally with an exponent (JSON numbers may carry one).
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def to_float(c: Column, remove_commas: bool = True) -> Column:
    """Text to double; anything that is not a plain decimal number gives NULL.

    Spark alone would read '12d' as 12.0, hence the shape guard.
    """
    v = F.regexp_replace(c, ",", "") if remove_commas else c
    return F.when(v.rlike(PLAIN_DECIMAL), v.try_cast("double"))


def to_whole_number(c: Column, strip: bool = False) -> Column:
    """Commas removed, read as a decimal and rounded half away from zero, as BIGINT.

    '1,234.5' -> 1235, '-2.5' -> -3, '>=239,200' -> NULL.
    """
    v = F.regexp_replace(strip_ws(c) if strip else c, ",", "")
    dec = F.when(v.rlike(PLAIN_DECIMAL), v.try_cast("decimal(38,0)"))
    return dec.try_cast("bigint")


def round_half_away(c: Column) -> Column:
    """Round a double to a whole number, half away from zero, as BIGINT."""
    return F.round(c, 0).try_cast("bigint")


def normalize_salary(lo: Column, hi: Column) -> tuple[Column, Column]:
    """Swap the bounds when both are non-NULL, non-zero and lo > hi."""
    swap = lo.isNotNull() & hi.isNotNull() & (lo != 0) & (hi != 0) & (lo > hi)
    return F.when(swap, hi).otherwise(lo), F.when(swap, lo).otherwise(hi)


def salary_midpoint(lo: Column, hi: Column) -> Column:
    """(lo + hi) / 2 when both are non-NULL and non-zero, else NULL."""
    return F.when((lo != 0) & (hi != 0), (lo + hi) / 2)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double when den > 0, else NULL."""
    return F.when(den > 0, num.cast("double") / den)

"""Date and timestamp parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DD optionally followed by a time and a UTC offset, as written by
# ISO-8601 producers; the date part is taken as written, the offset ignored.
ISO_DATE_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}(:?[0-9]{2}(:?[0-9]{2}([.,][0-9]+)?)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"
)
COMPACT_DATE = r"^[0-9]{8}$"

# Layoff notice date formats, tried in order; two-digit years are 20yy.
LAYOFF_DATE_FORMATS = ("M/d/yyyy", "yyyy-MM-dd", "M/d/yy", "yyyy-MM-dd HH:mm:ss")


def parse_iso_date(c: Column) -> Column:
    """ISO-8601 text to the calendar date as written; bad input gives NULL.

    Going through a timestamp would shift the day by the offset, and an
    unguarded cast accepts '2025'.
    """
    return (
        F.when(c.rlike(ISO_DATE_TIME), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))
        .when(c.rlike(COMPACT_DATE), F.try_to_date(c, "yyyyMMdd"))
    )


def parse_timestamp_formats(c: Column, formats: Sequence[str] = LAYOFF_DATE_FORMATS) -> Column:
    """The whole text read by the first format that gives a valid time, as TIMESTAMP_NTZ."""
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in formats]).cast("timestamp_ntz")


def week_start(ts: Column) -> Column:
    """Monday 00:00 of the week containing ``ts``."""
    return F.date_trunc("week", ts).cast("timestamp_ntz")


def month_start(c: Column) -> Column:
    """First day of the calendar month, as DATE."""
    return F.trunc(c.cast("date"), "month")

"""Return-on-tuition measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def roi(earnings: Column, tuition: Column) -> Column:
    """Ten-year earnings minus tuition when tuition > 0, else NULL (a difference)."""
    return F.when(tuition > 0, earnings - tuition)


def debt_to_earnings(debt: Column, earnings: Column) -> Column:
    """Median debt over ten-year earnings when earnings > 0, else NULL."""
    return F.when(earnings > 0, debt / earnings)


def value_index(earnings: Column, net_price: Column) -> Column:
    """Ten-year earnings minus average net price; NULL when either is NULL."""
    return earnings - net_price


def completion_rate(four_year: Column, shorter: Column) -> Column:
    """The four-year rate, else the under-four-year rate; 0.0 is a value."""
    return F.coalesce(four_year, shorter)

"""Calendar attributes of a date column, with SQL-database conventions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """Integer key yyyymmdd."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def semester(d: Column) -> Column:
    """1 for January to June, otherwise 2."""
    return F.when(F.month(d) <= 6, F.lit(1)).otherwise(F.lit(2))


def month_name(d: Column) -> Column:
    """Full English month name (``January``); ``monthname`` would give ``Jan``."""
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    """Full English weekday name (``Sunday``)."""
    return F.date_format(d, "EEEE")


def day_of_week(d: Column) -> Column:
    """Sunday = 1 to Saturday = 7."""
    return F.dayofweek(d)


def is_weekend(d: Column) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(d).isin(1, 7)


def week_of_year(d: Column) -> Column:
    """Sunday-first week number 0-53: days before the year's first Sunday are week 0.

    This is the default ``WEEK`` of SQL databases, not the ISO week of
    ``weekofyear``.
    """
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def days_since(d: Column, onset: str) -> Column:
    """Days from ``onset`` (yyyy-MM-dd) to ``d``; negative before the onset."""
    return F.datediff(d, F.lit(onset).cast("date"))

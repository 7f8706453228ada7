"""Calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weekday_name(date: Column | str) -> Column:
    """Full English weekday name with a capital initial, e.g. ``Tuesday``.

    Spark's ``dayname`` gives the short form (``Tue``); the ``EEEE`` pattern
    gives the full one, and Spark formats dates in the proleptic Gregorian
    calendar with an English locale.
    """
    return F.date_format(F.col(date) if isinstance(date, str) else date, "EEEE")


def calendar_parts(date: Column | str = "date") -> list[Column]:
    """``year``, ``month``, ``day_of_month`` and ``weekday_name`` of a date."""
    d = F.col(date) if isinstance(date, str) else date
    return [
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"),
        weekday_name(d).alias("weekday_name"),
    ]


def in_year(date: Column | str, year: int) -> Column:
    """Half-open date range for one calendar year, so the scan can prune on it."""
    d = F.col(date) if isinstance(date, str) else date
    return (d >= F.make_date(F.lit(year), F.lit(1), F.lit(1))) & (
        d < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1)))

"""Scoped holiday calendar: which holidays are observed, and one label per
place and day for each scope (city, state, nation).

The holiday table is small and of fixed size (a few hundred rows a year), so
every operator here works on a few thousand rows at most; the labels are
later joined to the sales lines with a size-checked broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_panel.functions.sizing import (DEFAULT_BROADCAST_ROWS, bounded_broadcast, broadcast_when,
                                          has_at_most)

#: The sales period: holidays outside it are not observed by default.
SALES_START = dt.date(2013, 1, 1)
SALES_END = dt.date(2017, 8, 15)

#: Holiday types and flag values as they appear in the calendar.
WORK_DAY = "Work Day"
NOT_TRANSFERRED = "False"
LOCAL, REGIONAL, NATIONAL = "Local", "Regional", "National"


def observed_holidays(holidays: DataFrame, start: dt.date | None = SALES_START,
                      end: dt.date | None = SALES_END, locale: str | None = None) -> DataFrame:
    """Holiday rows that are really observed.

    Keeps rows whose type is not a make-up ``Work Day``, that were not moved
    away (``transferred = 'False'``) and whose date lies in ``[start, end]``.
    A null in a tested column makes the comparison null, which drops the row.
    Comparisons are exact.  ``locale`` optionally keeps one scope.
    """
    cond = (F.col("type") != F.lit(WORK_DAY)) & (F.col("transferred") == F.lit(NOT_TRANSFERRED))
    if start is not None:
        cond = cond & (F.col("date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("date") <= F.lit(end))
    if locale is not None:
        cond = cond & (F.col("locale") == F.lit(locale))
    return holidays.filter(cond)


def _joined_types(col: str = "type"):
    # Distinct types, sorted by code point, joined without spaces.
    return F.array_join(F.array_sort(F.collect_set(col)), ",")


def city_holiday_labels(holidays: DataFrame, start=SALES_START, end=SALES_END) -> DataFrame:
    """One row per ``(date, locale_name)`` of observed local holidays.

    ``hols_type`` lists the distinct types that day, sorted and joined by
    commas, e.g. ``Additional,Transfer``.
    """
    return (observed_holidays(holidays, start, end, LOCAL)
            .groupBy("date", "locale_name")
            .agg(_joined_types().alias("hols_type")))


def state_holiday_labels(holidays: DataFrame, start=SALES_START, end=SALES_END) -> DataFrame:
    """Distinct observed regional ``(date, locale_name, type)``.

    A state-day with two types gives two rows; use
    :func:`state_holiday_label_per_day` where one row per day is needed.
    """
    return (observed_holidays(holidays, start, end, REGIONAL)
            .select("date", "locale_name", "type").distinct())


def state_holiday_label_per_day(holidays: DataFrame, start=SALES_START, end=SALES_END) -> DataFrame:
    """One row per ``(date, locale_name)`` of observed regional holidays, the
    types joined as for cities, so joining it never adds sales rows."""
    return (observed_holidays(holidays, start, end, REGIONAL)
            .groupBy("date", "locale_name")
            .agg(_joined_types().alias("hols_type")))


def national_holiday_labels(holidays: DataFrame, start=SALES_START, end=SALES_END) -> DataFrame:
    """One national holiday per date: the first by ``locale_name``, then ``type``.

    ``min`` of a struct orders field by field, so this is a plain aggregate
    (with a map-side partial) rather than a window.
    """
    return (observed_holidays(holidays, start, end, NATIONAL)
            .groupBy("date")
            .agg(F.min(F.struct("locale_name", "type")).alias("first"))
            .select("date", F.col("first.locale_name").alias("locale_name"),
                    F.col("first.type").alias("type")))


def ranked_duplicates(holidays: DataFrame, dates: list[dt.date] | None = None,
                      start=SALES_START, end=SALES_END) -> DataFrame:
    """Number the competing observed national holidays on the given dates.

    By default the dates are those with more than one observed national row.
    ``rn`` counts 1, 2, ... within a date in order of ``type``; rows of one
    type are further ordered by name and description, so the numbering is
    reproducible.
    """
    national = observed_holidays(holidays, start, end, NATIONAL)
    if dates is None:
        by_date = Window.partitionBy("date")
        national = (national.withColumn("_n", F.count(F.lit(1)).over(by_date))
                    .filter(F.col("_n") > 1).drop("_n"))
    else:
        national = national.filter(F.col("date").isin(list(dates)))
    rn = F.row_number().over(Window.partitionBy("date").orderBy("type", "locale_name", "description"))
    return national.select("date", rn.cast("int").alias("rn"), "type", "locale_name", "description")


def with_store_holidays(days: DataFrame, stores: DataFrame, holidays: DataFrame, start=SALES_START,
                        end=SALES_END) -> DataFrame:
    """Add ``is_holiday`` to rows with ``store_nbr`` and ``date``: whether the
    store observes a national holiday, or one of its state or city, that day.
    A store missing from ``stores`` observes the national ones."""
    observed = observed_holidays(holidays, start, end)
    small = has_at_most(holidays, DEFAULT_BROADCAST_ROWS)
    places = {NATIONAL: ["date"], REGIONAL: ["date", "state"], LOCAL: ["date", "city"]}
    out = days.join(bounded_broadcast(stores.select("store_nbr", "city", "state")), "store_nbr", "left")
    for locale, keys in places.items():
        flagged = (observed.filter(F.col("locale") == locale)
                   .select("date", *[F.col("locale_name").alias(k) for k in keys[1:]]).distinct()
                   .withColumn(f"_{locale}", F.lit(True)))
        out = out.join(broadcast_when(flagged, small), keys, "left")
    return (out.withColumn("is_holiday", F.coalesce(*[F.col(f"_{locale}") for locale in places], F.lit(False)))
            .select(*days.columns, "is_holiday"))


def holiday_day_counts(holidays: DataFrame, start=SALES_START, end=SALES_END) -> DataFrame:
    """Distinct observed holiday dates per ``(locale, locale_name)``, numbered.

    The numbering window has no partition, which is fine here: it runs on
    the aggregated output, one row per place.
    """
    counts = (observed_holidays(holidays, start, end)
              .groupBy("locale", "locale_name")
              .agg(F.count_distinct("date").alias("num_hols")))
    row_num = F.row_number().over(Window.orderBy("locale", "locale_name"))
    return counts.select(row_num.cast("int").alias("row_num"), "locale", "locale_name", "num_hols")

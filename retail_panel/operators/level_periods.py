"""Periods between lasting shifts in the sales level of a store and family.

Weekly means are computed by Spark; a series then is one short array (a few
hundred weeks), which is split at the lowest cost in one pass from its end.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Weeks in the shortest period: the forecast horizon.
MIN_WEEKS = 4
#: Differences in cost below this share of the whole cost are rounding errors.
ROUNDING = 1e-10


def period_lengths(values: np.ndarray, min_weeks: int = MIN_WEEKS) -> list[int]:
    """Lengths of the periods that ``values`` are split into at the lowest cost.

    A period costs the squared distance of its values from their mean, plus
    ``3 * v * ln(n)``, with ``v`` half the mean squared change from one value to
    the next.  At equal cost, fewer periods win, then the shorter first one.
    """
    n = len(values)
    if n < 2 * min_weeks:
        return [n]
    x = np.asarray(values, dtype="float64") - values[0]
    price = 1.5 * np.mean(np.diff(x) ** 2) * np.log(n)
    sums, squares = np.concatenate([[0.0], np.cumsum(x)]), np.concatenate([[0.0], np.cumsum(x * x)])
    slack = ROUNDING * (squares[n] + price)
    # Cost, number of periods and first length of the best split from each week on.
    cost, periods, first = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    cost[n] = 0.0
    for start in range(n - min_weeks, -1, -1):
        ends = np.arange(start + min_weeks, n + 1)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = np.maximum(spread, 0.0) + price + cost[ends]
        equal = ends[total <= total.min() + slack]
        end = equal[np.argmin(periods[equal])]
        cost[start], periods[start], first[start] = total[end - start - min_weeks], periods[end] + 1, end - start
    lengths, start = [], 0
    while start < n:
        lengths.append(int(first[start]))
        start += first[start]
    return lengths


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _period_lengths(series: pd.Series) -> pd.Series:
    return series.map(period_lengths)


def sales_level_periods(history: DataFrame, last: dt.date | None = None) -> DataFrame:
    """One row per store, family and period of a steady sales level.

    ``history`` has one line per store, family and day.  Weeks count back from its
    latest date, which is looked up unless given as ``last``; weeks without sales figures are skipped.  ``level`` is the mean of
    ``ln(1 + mean daily sales)`` over the period's weeks.
    """
    lines = history.filter(F.col("sales").isNotNull())
    last = F.lit(last or lines.agg(F.max("date")).first()[0]).cast("date")
    week_end = F.date_sub(last, F.floor(F.datediff(last, "date") / 7).cast("int") * 7)
    mean = F.sum("sales").cast("double") / F.count("sales")
    weeks = (lines.groupBy("store_nbr", "family", week_end.alias("week_end"))
             .agg(F.log1p(F.greatest(mean, F.lit(0.0))).alias("value")))
    series = (weeks.groupBy("store_nbr", "family")
              .agg(F.sort_array(F.collect_list(F.struct("week_end", "value"))).alias("weeks"))
              .withColumn("lengths", _period_lengths("weeks.value")))
    before = F.aggregate(F.slice("lengths", 1, F.col("place")), F.lit(0), lambda total, length: total + length)
    # Every series has a period. A plain posexplode would first filter out empty lists, and split each series twice for it.
    return (series.select("*", F.posexplode_outer("lengths").alias("place", "length"))
            .withColumn("part", F.slice("weeks", before + 1, F.col("length")))
            .select("store_nbr", "family", (F.col("place") + 1).alias("period"),
                    F.date_sub(F.element_at("part", 1)["week_end"], 6).alias("start_date"),
                    F.element_at("part", -1)["week_end"].alias("end_date"),
                    F.col("length").cast("long").alias("weeks"),
                    (F.aggregate("part", F.lit(0.0), lambda total, week: total + week["value"]) / F.col("length")).alias("level")))

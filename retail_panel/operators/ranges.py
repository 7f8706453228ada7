"""Low, middle and high sales forecasts for requested days.

A day's sales are read as the level of its store and family times an effect of
weekday and promotion, which all series share.  The quantiles of a series' past
sales without that effect, times the requested day's effect, are its range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_panel.plans.output import materialize

#: Share of days on which sales should stay at or below each figure.
RANGE = {"sales_low": 0.1, "sales_mid": 0.5, "sales_high": 0.9}
#: Days of history that a range is drawn from.
HISTORY_DAYS = 730
#: Days without effect that are added to every weekday and promotion, so that rare ones stay near 1.
STEADY_DAYS = 20

SERIES = ["store_nbr", "family"]
KIND = ["weekday", "promoted"]


def _with_kind(rows: DataFrame) -> DataFrame:
    return rows.withColumn("weekday", F.weekday("date")).withColumn("promoted", F.coalesce(F.col("onpromotion") > 0, F.lit(False)))


def _past_days(train: DataFrame, first_requested: Column, history_days: int) -> DataFrame:
    """Sales of every series and day before the first request, with the series' mean.

    The line with the highest id counts; returns beyond sales count as none sold.
    """
    lines = train.filter((F.col("date") < first_requested) & (F.col("date") >= F.date_sub(first_requested, history_days))
                         & F.col("sales").isNotNull())
    days = (lines.repartition(*SERIES).groupBy(*SERIES, "date")
            .agg(F.max(F.struct("id", "sales", "onpromotion")).alias("line"))
            .select(*SERIES, "date", F.greatest(F.col("line.sales").cast("double"), F.lit(0.0)).alias("sold"), "line.onpromotion"))
    return _with_kind(days.withColumn("mean_sold", F.avg("sold").over(Window.partitionBy(*SERIES))))


def sales_forecast_ranges(train: DataFrame, requests: DataFrame, history_days: int = HISTORY_DAYS) -> DataFrame:
    """``sales_low``, ``sales_mid`` and ``sales_high`` for every request id.

    Only sales before the earliest requested date are used, so past days can be
    requested to test the ranges.  A store and family without sales in these
    ``history_days`` gets the range of its family in all stores, a family without any
    that of all sales, and 0 where nothing was sold at all.
    """
    first_requested = F.lit(requests.agg(F.min("date")).first()[0]).cast("date")
    days = materialize(_past_days(train, first_requested, history_days), "past_days")
    effects = (days.filter("mean_sold > 0").groupBy(*KIND)
               .agg(((F.sum(F.col("sold") / F.col("mean_sold")) + STEADY_DAYS) / (F.count(F.lit(1)) + STEADY_DAYS)).alias("effect")))
    effects = F.broadcast(effects)  # at most 7 weekdays, promoted or not
    steady = days.join(effects, KIND, "left").withColumn("steady", F.col("sold") / F.coalesce("effect", F.lit(1.0)))
    shares = F.array(*map(F.lit, RANGE.values()))
    # A series has one value a day; families and all sales are unbounded and use a sketch.
    own = steady.groupBy(*SERIES).agg(F.percentile("steady", shares).alias("own"))
    by_family = steady.groupBy("family").agg(F.percentile_approx("steady", shares).alias("of_family"))
    overall = steady.agg(F.percentile_approx("steady", shares).alias("overall"))
    figures = F.coalesce("own", "of_family", "overall", F.array(*[F.lit(0.0)] * len(RANGE)))
    return (_with_kind(requests).join(effects, KIND, "left").join(own, SERIES, "left").join(by_family, "family", "left")
            .join(F.broadcast(overall))  # a single row
            .select("id", *[(figures[i] * F.coalesce("effect", F.lit(1.0))).alias(name) for i, name in enumerate(RANGE)]))

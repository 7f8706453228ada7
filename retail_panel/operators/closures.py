"""Periods in which stores were closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_panel.functions.sizing import bounded_broadcast
from retail_panel.operators import holidays as hol


def store_closures(transactions: DataFrame, train: DataFrame, stores: DataFrame, holidays: DataFrame,
                   start=hol.SALES_START, end=hol.SALES_END) -> DataFrame:
    """One row per store and period of closed days.

    A day is closed when its transaction count is 0.  A period lasts until a
    day with customers; days without a count do not end it and are its
    ``unknown_days``.  ``holiday_days`` are closed days on an observed holiday of
    the store, and ``selling_days`` closed days that have sales all the same.

    Numbering each closed day by the open days before it gives the periods in
    one pass over a store's days.  The sales lines are never shuffled while the
    closed days are few enough to broadcast.
    """
    count = F.col("transactions")
    days = (transactions.filter(count.isNotNull()).groupBy("store_nbr", "date")
            .agg(F.bool_or(count == 0).alias("closed")))
    open_before = F.count_if(~F.col("closed")).over(Window.partitionBy("store_nbr").orderBy("date"))
    closed = days.withColumn("period", open_before).filter("closed").select("store_nbr", "date", "period")
    sold = (train.filter(F.col("sales") > 0).select("store_nbr", "date")
            .join(bounded_broadcast(closed.select("store_nbr", "date")), ["store_nbr", "date"], "left_semi")
            .distinct().withColumn("sold", F.lit(True)))
    marked = hol.with_store_holidays(closed, stores, holidays, start, end).join(sold, ["store_nbr", "date"], "left")
    periods = marked.groupBy("store_nbr", "period").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).alias("closed_days"),
        F.count_if("is_holiday").alias("holiday_days"), F.count("sold").alias("selling_days"))
    unknown = F.datediff("end_date", "start_date") + 1 - F.col("closed_days")
    return periods.select("store_nbr", "start_date", "end_date", "closed_days", unknown.alias("unknown_days"),
                          "holiday_days", "selling_days")

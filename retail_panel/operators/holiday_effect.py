"""Sales lift on holidays, per store and holiday scope.

For each store-day on an observed holiday of a scope (national, the
store's state, the store's city), the comparison days are the same weekday
1, 2 and 3 weeks before and after that are not holidays of any scope for
the store.  The day's effect is its ``log1p`` sales minus the mean over its
comparison days with sales; a store's effect per scope averages those days.
Everything is a join on (store, date) keys: each holiday day looks at six
dates, so the work grows with the holiday days, not with their square.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_panel.functions.sizing import bounded_broadcast, broadcast_when, has_at_most
from retail_panel.operators import holidays as hol

#: Day offsets of the comparison days (same weekday, up to three weeks away).
OFFSETS = (-21, -14, -7, 7, 14, 21)


def holiday_effect(daily: DataFrame, stores: DataFrame, holidays: DataFrame,
                   start=hol.SALES_START, end=hol.SALES_END) -> DataFrame:
    """``store_nbr, scope, n_days, mean_log_effect, pct_effect`` per store and scope.

    ``daily`` holds one row per store-day with ``sales_sum``.
    """
    obs = hol.observed_holidays(holidays, start, end)
    small = has_at_most(holidays, 1_000_000)
    nat = broadcast_when(obs.filter(F.col("locale") == hol.NATIONAL).select("date").distinct(), small)
    reg = broadcast_when(obs.filter(F.col("locale") == hol.REGIONAL)
                         .select("date", F.col("locale_name").alias("state")).distinct(), small)
    loc = broadcast_when(obs.filter(F.col("locale") == hol.LOCAL)
                         .select("date", F.col("locale_name").alias("city")).distinct(), small)
    sd = (daily.filter(F.col("sales_sum").isNotNull())
          .select("store_nbr", "date", F.log1p(F.greatest("sales_sum", F.lit(0.0))).alias("ly"))
          .join(bounded_broadcast(stores.select("store_nbr", "city", "state")), "store_nbr", "left"))
    days = (sd.join(nat, "date").select("store_nbr", "date", "ly", F.lit(hol.NATIONAL).alias("scope"))
            .unionByName(sd.join(reg, ["date", "state"])
                         .select("store_nbr", "date", "ly", F.lit(hol.REGIONAL).alias("scope")))
            .unionByName(sd.join(loc, ["date", "city"])
                         .select("store_nbr", "date", "ly", F.lit(hol.LOCAL).alias("scope"))))
    any_holiday = days.select("store_nbr", "date").distinct()
    comparisons = (days.select("store_nbr", "date", "scope",
                               F.explode(F.array(*[F.lit(o) for o in OFFSETS])).alias("_off"))
                   .withColumn("_cdate", F.date_add("date", F.col("_off")))
                   .join(any_holiday.select("store_nbr", F.col("date").alias("_cdate")),
                         ["store_nbr", "_cdate"], "left_anti")
                   .join(sd.select("store_nbr", F.col("date").alias("_cdate"), F.col("ly").alias("_cly")),
                         ["store_nbr", "_cdate"])
                   .groupBy("store_nbr", "date", "scope").agg(F.avg("_cly").alias("_base")))
    per_day = days.join(comparisons, ["store_nbr", "date", "scope"]) \
        .withColumn("_effect", F.col("ly") - F.col("_base"))
    return (per_day.groupBy("store_nbr", "scope")
            .agg(F.count(F.lit(1)).alias("n_days"), F.avg("_effect").alias("mean_log_effect"))
            .withColumn("pct_effect", F.expm1("mean_log_effect")))

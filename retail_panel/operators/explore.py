"""Exploration summaries: coverage per city and store, the store footprint
of states and cities, assortments, and per-series totals.

All are plain group-bys whose output is bounded by the number of stores,
cities or families; numbering windows run only on that aggregated output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_panel.functions.calendar import calendar_parts as _calendar_parts
from retail_panel.functions.sizing import bounded_broadcast


def _numbered(df: DataFrame, *order_cols: str) -> DataFrame:
    """Number a report with few rows (one per city or state) in one window."""
    row_num = F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_first() for c in order_cols]))
    return df.select(row_num.cast("int").alias("row_num"), *df.columns)


def city_timeline(train: DataFrame, stores: DataFrame) -> DataFrame:
    """First and last sales date per city (null city: unlisted stores).

    Spans are taken per store first, so only one row per store meets the
    store list.
    """
    per_store = train.groupBy("store_nbr").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    spans = (per_store.join(bounded_broadcast(stores.select("store_nbr", "city")), "store_nbr", "left")
             .groupBy("city")
             .agg(F.min("_first").alias("city_start_date"), F.max("_last").alias("city_end_date")))
    return _numbered(spans, "city")


def store_observations(train: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales rows per (city, store) of the store list; unlisted stores form
    one group with null city and store.  Rows are counted per store before
    the store list is joined, and the numbering (one row per store) runs in
    parallel."""
    from retail_panel.functions.ranking import numbered

    per_store = train.groupBy("store_nbr").agg(F.count(F.lit(1)).alias("_n"))
    listed = stores.select(F.col("store_nbr").alias("_sn"), "city", F.col("store_nbr").alias("listed_nbr"))
    counts = (per_store.join(bounded_broadcast(listed), F.col("store_nbr") == F.col("_sn"), "left")
              .groupBy("city", "listed_nbr")
              .agg(F.sum("_n").cast("bigint").alias("time_points"))
              .select("city", F.col("listed_nbr").alias("store_nbr"), "time_points"))
    return numbered(counts, [F.col("city").asc_nulls_first(), F.col("store_nbr").asc_nulls_first()])


def state_footprint(stores: DataFrame) -> DataFrame:
    """Distinct cities and store rows per state."""
    counts = stores.groupBy("state").agg(F.count_distinct("city").alias("city_count"),
                                         F.count(F.lit(1)).alias("store_count"))
    return _numbered(counts, "state")


def city_footprint(stores: DataFrame) -> DataFrame:
    """Store rows per (state, city)."""
    return stores.groupBy("state", "city").agg(F.count(F.lit(1)).alias("store_count"))


def distinct_members(train: DataFrame, stores: DataFrame) -> DataFrame:
    """Distinct families and stores of the sales lines, states and cities of
    the store list, as ``(member_kind, member)`` text pairs."""
    parts = [
        train.select(F.lit("family").alias("member_kind"), F.col("family").alias("member")),
        train.select(F.lit("store").alias("member_kind"), F.col("store_nbr").cast("string").alias("member")),
        stores.select(F.lit("state").alias("member_kind"), F.col("state").alias("member")),
        stores.select(F.lit("city").alias("member_kind"), F.col("city").alias("member")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("member").isNotNull()).distinct()


def families_sold(train: DataFrame) -> DataFrame:
    """Per store, the sorted distinct families it has any sales row for."""
    return (train.groupBy("store_nbr")
            .agg(F.array_sort(F.collect_set("family")).alias("family_sold")))


def families_not_sold(train: DataFrame, catalogue: list[str] | None = None) -> DataFrame:
    """Per store, the catalogue families it never has a row for, sorted.

    The catalogue is every family of the sales lines unless given.  It is one
    sorted list, computed once by a scalar subquery, so each store's complement
    is a single ``array_except`` with no join at all.
    """
    if catalogue is None:
        families = train.agg(F.collect_set("family").alias("families")).scalar()
    else:
        families = F.array(*map(F.lit, catalogue)).cast("array<string>")
    return (families_sold(train)
            .select("store_nbr",
                    F.sort_array(F.array_except(families, F.col("family_sold"))).alias("family_not_sold")))


def family_counts(train: DataFrame) -> DataFrame:
    """Distinct families with rows per store."""
    return train.groupBy("store_nbr").agg(F.count_distinct("family").alias("family_count"))


def store_family_totals(train: DataFrame) -> DataFrame:
    """Row count, sums and means of sales and promotions per store and family.

    Means divide the exact sum by the count of non-null values, so the
    decimal sales are not rounded before the division.
    """
    return (train.groupBy("store_nbr", "family").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("sales").cast("decimal(20,3)").alias("sales_sum"),
        F.try_divide(F.sum("sales").cast("double"), F.count("sales").cast("double")).alias("sales_mean"),
        F.sum("onpromotion").cast("bigint").alias("onpromotion_sum"),
        F.try_divide(F.sum("onpromotion").cast("double"), F.count("onpromotion").cast("double"))
         .alias("onpromotion_mean")))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per non-null value of ``col``, most frequent first, ties by value."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col).count()
            .orderBy(F.desc("count"), F.col(col)))


def calendar_parts(train: DataFrame) -> DataFrame:
    """Year, month, day of month and weekday name of each distinct sales date."""
    return train.select("date").distinct().select("date", *_calendar_parts("date"))


def store_slice(train: DataFrame, store_nbr: int) -> DataFrame:
    """All sales lines of one store (the filter reaches the Parquet scan)."""
    return train.filter(F.col("store_nbr") == F.lit(store_nbr))


def promotion_lift(train: DataFrame) -> DataFrame:
    """Sales on promotion days against other days, per store and family.

    Lines are summed per store-family-day first (a day is a promotion day
    when any of its lines has items on promotion); days without a sales
    value are left out.  ``lift`` is ``expm1`` of the difference of mean
    ``log1p`` sales, null when either kind of day is missing.
    """
    days = (train.groupBy("store_nbr", "family", "date")
            .agg(F.sum("sales").cast("double").alias("_s"), F.sum("onpromotion").alias("_p"))
            .filter(F.col("_s").isNotNull())
            .withColumn("_ly", F.log1p(F.greatest("_s", F.lit(0.0))))
            .withColumn("_promo", F.coalesce(F.col("_p") > 0, F.lit(False))))
    out = days.groupBy("store_nbr", "family").agg(
        F.count_if("_promo").alias("promo_days"), F.count_if(~F.col("_promo")).alias("base_days"),
        F.avg(F.when(F.col("_promo"), F.col("_ly"))).alias("promo_mean_log"),
        F.avg(F.when(~F.col("_promo"), F.col("_ly"))).alias("base_mean_log"))
    return out.withColumn("lift", F.expm1(F.col("promo_mean_log") - F.col("base_mean_log")))

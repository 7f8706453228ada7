"""Daily store series: totals per store-day, a regular daily grid, gap
imputation, backtest folds, box statistics and outlier treatment.

A series is one store's days.  Its length is bounded by the calendar (a few
thousand days) however many stores there are, so per-series windows and
exact per-store quantiles stay small; parallelism grows with the number of
stores.  Groupings that span all stores (weekday, month) use the
exact quantiles of :mod:`retail_panel.operators.quantiles`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_panel.functions.calendar import in_year, weekday_name
from retail_panel.operators import holidays as hol
from retail_panel.operators.enrich import transactions_by_store_day
from retail_panel.operators.quantiles import (approx_quantiles, box_stats, counted, exact_quantiles,
                                              series_quantiles)
from retail_panel.plans.output import materialize

MEASURES = ("sales_sum", "onpromotion_sum", "transactions_sum")
HORIZON = 28
N_FOLDS = 3


def store_daily_totals(train: DataFrame, transactions: DataFrame) -> DataFrame:
    """One row per store-day with sales lines.

    ``sales_sum`` and ``onpromotion_sum`` add up the lines' non-null values;
    ``transactions_sum`` is the store-day's ticket count taken once (the
    largest non-null count), not once per family line.
    """
    daily = train.groupBy("store_nbr", "date").agg(
        F.sum("sales").cast("double").alias("sales_sum"),
        F.sum("onpromotion").cast("bigint").alias("onpromotion_sum"))
    tickets = transactions_by_store_day(transactions)
    return (daily.join(tickets, ["store_nbr", "date"], "left")
            .select("store_nbr", "date", "sales_sum", "onpromotion_sum",
                    F.col("transactions").cast("bigint").alias("transactions_sum")))


def year_slice(daily: DataFrame, year: int) -> DataFrame:
    """Rows of one calendar year (a half-open date range)."""
    return daily.filter(in_year("date", year))


def daily_grid(daily: DataFrame) -> DataFrame:
    """Every calendar day from each store's first to last date.

    Missing days are added with null measures and ``is_filled = true``.
    """
    spans = daily.groupBy("store_nbr").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    grid = spans.select("store_nbr", F.explode(F.sequence("_first", "_last")).alias("date"))
    return (grid.join(daily.withColumn("_present", F.lit(True)), ["store_nbr", "date"], "left")
            .select("store_nbr", "date", *MEASURES, F.col("_present").isNull().alias("is_filled")))


def impute_series(grid: DataFrame) -> DataFrame:
    """Fill gaps per store: sales with the series median, promotions and
    transactions with the series mean; measures become doubles."""
    series = Window.partitionBy("store_nbr")
    fills = {"sales_sum": F.median, "onpromotion_sum": F.avg, "transactions_sum": F.avg}
    return grid.select("store_nbr", "date", *[
        F.coalesce(F.col(name).cast("double"), fill(name).over(series)).alias(name) for name, fill in fills.items()],
        "is_filled")


def backtest_folds(grid: DataFrame, horizon: int = HORIZON, n_folds: int = N_FOLDS,
                   min_train_days: int | None = None) -> DataFrame:
    """Expanding-window folds per store, fold 1 the most recent.

    Fold ``k`` cuts at ``last - horizon * k`` days; it trains from the first
    day to the cutoff and tests the next ``horizon`` days.  A fold needs at
    least ``min_train_days`` (default: the horizon) training days.
    """
    need = horizon if min_train_days is None else min_train_days
    spans = grid.groupBy("store_nbr").agg(F.min("date").alias("train_start"), F.max("date").alias("_last"))
    folds = spans.select("store_nbr", "train_start", "_last",
                         F.explode(F.sequence(F.lit(1), F.lit(n_folds))).alias("fold"))
    cutoff = F.date_sub("_last", F.col("fold") * F.lit(horizon))
    out = (folds.withColumn("cutoff", cutoff)
           .withColumn("train_days", (F.datediff("cutoff", "train_start") + 1).cast("int"))
           .filter(F.col("train_days") >= F.lit(need)))
    return out.select("store_nbr", F.col("fold").cast("int").alias("fold"), "cutoff", "train_start",
                      F.col("cutoff").alias("train_end"),
                      F.date_add("cutoff", 1).alias("test_start"),
                      F.date_add("cutoff", horizon).alias("test_end"), "train_days")


def _long_measures(daily: DataFrame) -> DataFrame:
    """(grouping, grp, measure, value) for weekday, month and store groupings."""
    groupings = [("weekday", weekday_name("date")),
                 ("month", F.month("date").cast("string")),
                 ("store", F.col("store_nbr").cast("string"))]
    return daily.select(F.explode(F.array(*[
        F.struct(F.lit(g).alias("grouping"), expr.alias("grp"), F.lit(m).alias("measure"),
                 F.col(m).cast("double").alias("value"))
        for g, expr in groupings for m in MEASURES])).alias("s")).select("s.*")


def seasonal_box_stats(daily: DataFrame, approximate: bool = False,
                       accuracy: int = 10_000) -> DataFrame:
    """Box statistics of the store-day measures by weekday, month and store.

    Weekday and month groups span every store, so quartiles come from counted
    values (or ``percentile_approx`` when ``approximate``), never from one task
    holding a whole group.
    """
    keys = ["grouping", "grp", "measure"]
    probs, names = [0.25, 0.5, 0.75], ["q1", "median", "q3"]
    if approximate:
        values = _long_measures(materialize(daily, "store_day_totals")).filter(F.col("value").isNotNull())
        counts = values.select(*keys, F.col("value").alias("_v"), F.lit(1).alias("_n"))
        quartiles = approx_quantiles(values, keys, "value", probs, names, accuracy)
    else:
        counts = counted(_long_measures(daily), keys, "value")
        quartiles = exact_quantiles(counts, keys, probs, names)
    return box_stats(counts, keys, quartiles)


def treat_outliers(daily: DataFrame) -> DataFrame:
    """Flag and clip each store's daily sales at its Tukey fences."""
    s, series = F.col("sales_sum"), Window.partitionBy("store_nbr")
    quartiles = F.percentile(s, F.array(F.lit(0.25), F.lit(0.75))).over(series)
    fenced = daily.select("store_nbr", "date", "sales_sum", quartiles.alias("_q")).withColumn("_iqr", F.col("_q")[1] - F.col("_q")[0])
    low, high = F.col("_q")[0] - 1.5 * F.col("_iqr"), F.col("_q")[1] + 1.5 * F.col("_iqr")
    return fenced.select("store_nbr", "date", "sales_sum", ((s < low) | (s > high)).alias("is_outlier"),
                         F.when(s < low, low).when(s > high, high).otherwise(s).alias("sales_clipped"))


def store_activity(transactions: DataFrame, stores: DataFrame, holidays: DataFrame,
                   start=hol.SALES_START, end=hol.SALES_END) -> DataFrame:
    """Spread of each store's daily ticket counts and its closed days.

    ``zero_days`` are dates with a zero count; ``holiday_zero_days`` those
    on an observed holiday of the store (national, its state's or its
    city's); ``null_days`` dates with a missing count.  ``spread_rank``
    orders stores by interquartile range, largest first.
    """
    from retail_panel.functions.ranking import numbered

    rows = transactions.select("store_nbr", "date", "transactions").distinct()
    q = series_quantiles(rows, ["store_nbr"], "transactions", [0.25, 0.75], ["q1", "q3"])
    closed = rows.filter(F.col("transactions") == 0).select("store_nbr", "date").distinct()
    zero = (hol.with_store_holidays(closed, stores, holidays, start, end).groupBy("store_nbr")
            .agg(F.count(F.lit(1)).alias("zero_days"), F.count_if("is_holiday").alias("holiday_zero_days")))
    nulls = (rows.filter(F.col("transactions").isNull()).groupBy("store_nbr")
             .agg(F.count_distinct("date").alias("null_days")))
    all_stores = rows.select("store_nbr").distinct()
    report = (all_stores.join(q.drop("n"), "store_nbr", "left")
              .join(zero, "store_nbr", "left").join(nulls, "store_nbr", "left")
              .select("store_nbr", "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr"),
                      F.coalesce("zero_days", F.lit(0)).cast("bigint").alias("zero_days"),
                      F.coalesce("holiday_zero_days", F.lit(0)).cast("bigint").alias("holiday_zero_days"),
                      F.coalesce("null_days", F.lit(0)).cast("bigint").alias("null_days")))
    return numbered(report, [F.col("iqr").desc_nulls_last(), F.col("store_nbr").asc()],
                    "spread_rank").select("store_nbr", "q1", "q3", "iqr", "zero_days",
                                          "holiday_zero_days", "null_days", "spread_rank")

"""Backtests of simple forecasting baselines, their errors, and leaderboards.

Per store and fold, the training rows are the store's grid rows up to the
fold's cutoff.  Each baseline needs only a few per-group aggregates (last,
first, mean, last value per weekday), so forecasts are built from one
grouped aggregate and an exploded 28-day horizon -- no per-series Python.
Joining the grid to the folds repeats a store's rows once per fold, a
fixed factor of three.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_panel.functions.metrics import is_scorable, squared_log_error
from retail_panel.functions.sizing import bounded_broadcast

BASELINE_MODELS = ("naive", "seasonal_naive", "mean", "drift")
FORECAST_COLUMNS = ["store_nbr", "fold", "model", "date", "h", "forecast"]


def training_rows(grid: DataFrame, folds: DataFrame, value: str = "sales_sum") -> DataFrame:
    """Non-null training values of every (store, fold)."""
    return (grid.select("store_nbr", "date", value).filter(F.col(value).isNotNull())
            .join(bounded_broadcast(folds.select("store_nbr", "fold", "cutoff", "test_start", "test_end")),
                  "store_nbr")
            .filter(F.col("date") <= F.col("cutoff")))


def test_days(folds: DataFrame) -> DataFrame:
    """(store, fold, date, h) for each day of each fold's test window."""
    return (folds.select("store_nbr", "fold", "test_start",
                         F.explode(F.sequence("test_start", "test_end")).alias("date"))
            .withColumn("h", (F.datediff("date", "test_start") + 1).cast("int"))
            .drop("test_start"))


def baseline_forecasts(grid: DataFrame, folds: DataFrame, value: str = "sales_sum") -> DataFrame:
    """Naive, seasonal naive, mean and drift forecasts for every test day.

    * naive: the latest training value;
    * seasonal_naive: the latest training value on the same weekday, else naive;
    * mean: the mean training value;
    * drift: the line from the first to the last training value, extended.

    Forecasts below zero become zero.  A fold without training values gives
    no rows.
    """
    train = training_rows(grid, folds, value)
    v = F.col(value)
    summary = train.groupBy("store_nbr", "fold").agg(
        F.max("date").alias("_last_date"), F.max_by(v, "date").alias("_last"),
        F.min("date").alias("_first_date"), F.min_by(v, "date").alias("_first"),
        F.avg(v).alias("_mean"))
    seasonal = (train.withColumn("_dow", F.dayofweek("date"))
                .groupBy("store_nbr", "fold", "_dow").agg(F.max_by(v, "date").alias("_season")))
    days = (test_days(folds).join(summary, ["store_nbr", "fold"])
            .withColumn("_dow", F.dayofweek("date"))
            .join(seasonal, ["store_nbr", "fold", "_dow"], "left"))
    span = F.datediff("_last_date", "_first_date")
    drift = F.when(span == 0, F.col("_last")).otherwise(
        F.col("_last") + F.datediff("date", "_last_date")
        * (F.col("_last") - F.col("_first")) / span)
    models = {
        "naive": F.col("_last"),
        "seasonal_naive": F.coalesce(F.col("_season"), F.col("_last")),
        "mean": F.col("_mean"),
        "drift": drift,
    }
    out = days.select("store_nbr", "fold", "date", "h", F.explode(F.array(*[
        F.struct(F.lit(name).alias("model"), expr.cast("double").alias("forecast"))
        for name, expr in models.items()])).alias("m"))
    clip = F.when(F.col("m.forecast") < 0, F.lit(0.0)).otherwise(F.col("m.forecast"))
    return out.select("store_nbr", F.col("fold").cast("int").alias("fold"), F.col("m.model").alias("model"),
                      "date", "h", clip.alias("forecast"))


def forecast_errors(forecasts: DataFrame, grid: DataFrame, value: str = "sales_sum",
                    keys=("store_nbr", "model", "fold")) -> DataFrame:
    """MSLE and RMSLE of forecasts against the actual values per ``keys``.

    Pairs with a null actual are left out; pairs with a negative side are
    counted in ``n_rejected`` and not scored.
    """
    actual = grid.select("store_nbr", "date", F.col(value).cast("double").alias("_actual"))
    pairs = forecasts.join(actual, ["store_nbr", "date"], "left")
    a, f = F.col("_actual"), F.col("forecast")
    present = a.isNotNull() & f.isNotNull()
    ok = present & is_scorable(a, f)
    return pairs.groupBy(*keys).agg(
        F.count_if(ok).cast("bigint").alias("n"),
        F.count_if(present & ~is_scorable(a, f)).cast("bigint").alias("n_rejected"),
        F.avg(F.when(ok, squared_log_error(a, f))).alias("msle")).withColumn(
        "rmsle", F.sqrt("msle")).select(*keys, "n", "n_rejected", "msle", "rmsle")


def leaderboard(errors: DataFrame, score: str = "rmsle", greater_is_better: bool = False,
                series_key=("store_nbr",)) -> DataFrame:
    """Mean score over folds per series and model, ranked within the series.

    Ties go to the model name; a model without a score ranks last.
    """
    keys = list(series_key)
    per_model = errors.groupBy(*keys, "model").agg(
        F.count(score).alias("folds"), F.avg(score).alias(f"mean_{score}"))
    mean_col = F.col(f"mean_{score}")
    order = mean_col.desc_nulls_last() if greater_is_better else mean_col.asc_nulls_last()
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(order, F.col("model")))
    return (per_model.withColumn("rank", rank.cast("int"))
            .withColumn("is_best", F.col("rank") == 1))


def metric_errors(forecasts: DataFrame, grid: DataFrame,
                  metrics: dict[str, Callable[[Column, Column], Column]],
                  value: str = "sales_sum", keys=("store_nbr", "model", "fold")) -> DataFrame:
    """Score forecasts with caller-supplied aggregate metrics.

    Each metric is a function ``(actual, forecast) -> aggregate Column``
    evaluated over the pairs with a non-null actual.
    """
    actual = grid.select("store_nbr", "date", F.col(value).cast("double").alias("_actual"))
    pairs = (forecasts.join(actual, ["store_nbr", "date"], "left")
             .filter(F.col("_actual").isNotNull() & F.col("forecast").isNotNull()))
    return pairs.groupBy(*keys).agg(*[fn(F.col("_actual"), F.col("forecast")).alias(name)
                                      for name, fn in metrics.items()])


def linear_trend_forecasts(grid: DataFrame, folds: DataFrame, value: str = "sales_sum") -> DataFrame:
    """A least-squares line through each (store, fold)'s training values,
    extended over the test days (``regr_slope`` and ``regr_intercept`` on
    the day number), floored at zero."""
    train = training_rows(grid, folds, value).withColumn("_x", F.unix_date("date").cast("double"))
    fit = train.groupBy("store_nbr", "fold").agg(
        F.regr_slope(F.col(value), F.col("_x")).alias("_b"),
        F.regr_intercept(F.col(value), F.col("_x")).alias("_a"),
        F.avg(value).alias("_mean"))
    line = F.coalesce(F.col("_a") + F.col("_b") * F.unix_date("date").cast("double"), F.col("_mean"))
    return (test_days(folds).join(fit, ["store_nbr", "fold"])
            .select("store_nbr", F.col("fold").cast("int").alias("fold"), F.lit("linear_trend").alias("model"),
                    "date", "h", F.greatest(line, F.lit(0.0)).alias("forecast")))

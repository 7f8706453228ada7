"""Forecasting jobs: diagnostics, candidate models, leaderboards, the
refit of each series' winner, and the answer file for forecast requests.

Series are the stores' daily sales.  Every candidate is backtested on the
same expanding-window folds (28-day horizon) and scored by RMSLE.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_panel.functions.sizing import bounded_broadcast
from retail_panel.operators import (diagnostics, drivers, features, forecast, level_periods, ranges, reconcile, regression,
                                    series, statistical)
from retail_panel.plans.loading import train_restatement_merge
from retail_panel.plans.output import materialize, python_parallelism, save_version, source_tag, table_dir
from retail_panel.session import ship_package
from retail_panel.sources.tables import Tables


def _grid(t: Tables) -> DataFrame:
    return series.daily_grid(series.store_daily_totals(t.train, t.store_transactions))


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model-ready table of past and requested series days, written for training."""
    t = Tables(spark, data_dir)
    rows = features.forecast_features(t.train, t.forecast_requests, t.stores, t.holidays_events, t.oil_prices,
                                      t.store_transactions)
    return save_version(rows, table_dir(spark, f"forecast_features/{source_tag(data_dir)}"))


def sales_level_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged sales history of every store and family, split where its level shifted lastingly."""
    ship_package(spark)
    # The merged history ends with the last line that has a sales figure; asking the lines saves a second merge.
    last = Tables(spark, data_dir).train.filter("sales IS NOT NULL AND id IS NOT NULL").agg(F.max("date")).first()[0]
    return level_periods.sales_level_periods(train_restatement_merge(spark, data_dir), last)


def series_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.autocorrelation(series.impute_series(_grid(Tables(spark, data_dir))))


def series_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.series_diagnostics(series.impute_series(_grid(Tables(spark, data_dir))))


def statistical_candidates(grid: DataFrame, windows: DataFrame) -> DataFrame:
    """Forecasts of every statistical model for every (store, window)."""
    ship_package(grid.sparkSession)
    day = F.unix_date
    asked = windows.groupBy("store_nbr").agg(F.collect_list(F.struct(
        "fold", day("cutoff").alias("cutoff"), day("test_end").alias("test_end"))).alias("windows"))
    # Model fitting is CPU-heavy per byte: spread the stores over an explicit
    # number of partitions (adaptive execution would merge the small shuffle
    # into one task); the grouping then reuses this partitioning.
    stores = (grid.select("store_nbr", F.struct(day("date").alias("day"), F.col("sales_sum").cast("double").alias("value")).alias("day"))
              .repartition(python_parallelism(grid.sparkSession), "store_nbr")
              .groupBy("store_nbr").agg(F.sort_array(F.collect_list("day")).alias("days"))
              .join(bounded_broadcast(asked), "store_nbr"))
    return stores.mapInArrow(statistical.forecast_stores, statistical.FORECAST_SCHEMA)


def statistical_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = materialize(_grid(Tables(spark, data_dir)), "grid")
    return statistical_candidates(grid, series.backtest_folds(grid))


def _regression_inputs(t: Tables, grid: DataFrame, future: DataFrame | None = None) -> DataFrame:
    days = grid.select("store_nbr", "date", "sales_sum", "onpromotion_sum", "transactions_sum")
    if future is not None:
        days = days.unionByName(future)
    return regression.regression_features(days, t.stores, t.holidays_events, t.oil_prices)


def regression_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    grid = materialize(_grid(t), "grid")
    predictors = materialize(_regression_inputs(t, grid), "features")
    return regression.fit_and_forecast(predictors, series.backtest_folds(grid))


def all_candidates(spark: SparkSession, t: Tables, grid: DataFrame, windows: DataFrame,
                   predictors: DataFrame) -> DataFrame:
    cols = forecast.FORECAST_COLUMNS
    return (forecast.baseline_forecasts(grid, windows).select(*cols)
            .unionByName(forecast.linear_trend_forecasts(grid, windows).select(*cols))
            .unionByName(statistical_candidates(grid, windows).select(*cols))
            .unionByName(regression.fit_and_forecast(predictors, windows).select(*cols)))


def _backtest(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The daily grid, and the forecasts of every candidate for its folds."""
    t = Tables(spark, data_dir)
    grid = materialize(_grid(t), "grid")
    folds = series.backtest_folds(grid)
    predictors = materialize(_regression_inputs(t, grid), "features")
    return grid, all_candidates(spark, t, grid, folds, predictors)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate (baselines, statistical models, the regression) ranked
    per store by mean backtest RMSLE."""
    grid, forecasts = _backtest(spark, data_dir)
    errors = forecast.forecast_errors(forecasts, grid)
    return forecast.leaderboard(errors).select("store_nbr", "model", "folds", "mean_rmsle", "rank", "is_best")


def _mae(actual: Column, forecast_col: Column) -> Column:
    return F.avg(F.abs(forecast_col - actual))


def custom_metric_leaderboard(spark: SparkSession, data_dir: str,
                              metric: tuple[str, Callable[[Column, Column], Column], bool] = ("mae", _mae, False)
                              ) -> DataFrame:
    """Every candidate ranked per store by a caller's metric ``(name, fn,
    greater_is_better)``, with mean RMSLE alongside.  ``fn(actual,
    forecast)`` returns an aggregate Column.  The default is mean absolute
    error, lower being better."""
    from retail_panel.functions.metrics import rmsle
    name, fn, greater = metric
    grid, forecasts = _backtest(spark, data_dir)
    scores = materialize(forecast.metric_errors(forecasts, grid, {name: fn, "rmsle": rmsle}), "scores")
    board = forecast.leaderboard(scores, score=name, greater_is_better=greater)
    rm = scores.groupBy("store_nbr", "model").agg(F.avg("rmsle").alias("mean_rmsle"))
    return (board.join(rm, ["store_nbr", "model"], "left")
            .select("store_nbr", "model", "folds", F.lit(name).alias("metric"),
                    F.col(f"mean_{name}").alias("mean_metric"), F.lit(greater).alias("greater_is_better"),
                    "mean_rmsle", "rank", "is_best"))


def reconciled_hierarchy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next 28 days of sales for the country and every state, city and store, adding up."""
    t = Tables(spark, data_dir)
    return reconcile.reconciled_forecast(t.train, t.stores)


def forecast_driver_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much worse the 28-day forecast gets without promotions, holidays, oil prices or transactions."""
    t = Tables(spark, data_dir)
    days = materialize(series.store_daily_totals(t.train, t.store_transactions), "store_day_totals")
    predictors = materialize(_regression_inputs(t, days), "features")
    return drivers.driver_value(predictors, days.agg(F.max("date")).first()[0])


def _future_days(t: Tables) -> DataFrame:
    """Requested store-days after the sales period, with planned promotions."""
    return (t.forecast_requests.groupBy("store_nbr", "date")
            .agg(F.sum("onpromotion").cast("bigint").alias("onpromotion_sum"))
            .select("store_nbr", "date", F.lit(None).cast("double").alias("sales_sum"),
                    "onpromotion_sum", F.lit(None).cast("bigint").alias("transactions_sum")))


#: Models for stores without a backtest winner, in order: the second needs no
#: history of the store itself.
FALLBACK_MODELS = ("seasonal_naive", "linear_regression")


def best_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's backtest winner, refitted on its whole history, forecasting
    the requested days after the sales period.

    The refit is the same candidate run with one window per store: training
    up to its last sales day, testing up to the last requested day.  Stores
    too young for a backtest, and winners that cannot be refitted, fall back
    to the first of :data:`FALLBACK_MODELS` that has a forecast; a store that
    never sold starts at the last day of all sales.
    """
    t = Tables(spark, data_dir)
    grid = materialize(_grid(t), "grid")
    folds = series.backtest_folds(grid)
    future = _future_days(t)
    predictors = materialize(_regression_inputs(t, grid, future), "features")
    last = grid.groupBy("store_nbr").agg(F.max("date").alias("cutoff"))
    end = future.groupBy("store_nbr").agg(F.max("date").alias("test_end"))
    sales_end = grid.agg(F.max("date").alias("d")).first()["d"]
    refit = (end.join(last, "store_nbr", "left")
             .withColumn("cutoff", F.coalesce("cutoff", F.lit(sales_end)))
             .filter(F.col("test_end") > F.col("cutoff"))
             .select("store_nbr", F.lit(0).cast("int").alias("fold"), "cutoff",
                     F.date_add("cutoff", 1).alias("test_start"), "test_end"))
    windows = folds.select(*refit.columns).unionByName(refit)
    # One run of every candidate over the backtest folds and the refit
    # window (fold 0) together, written once and read twice.
    forecasts = materialize(all_candidates(spark, t, grid, windows, predictors), "candidate_forecasts")
    board = forecast.leaderboard(forecast.forecast_errors(forecasts.filter(F.col("fold") > 0), grid))
    winners = board.filter("is_best").select("store_nbr", F.col("model").alias("winner"))
    requested = future.select("store_nbr", "date")
    choice = F.when(F.col("model") == F.col("winner"), 0)
    for place, name in enumerate(FALLBACK_MODELS, 1):
        choice = choice.when(F.col("model") == name, place)
    return (forecasts.filter((F.col("fold") == 0) & F.col("forecast").isNotNull())
            .join(bounded_broadcast(winners), "store_nbr", "left")
            .withColumn("choice", choice).filter(F.col("choice").isNotNull())
            .join(requested, ["store_nbr", "date"], "left_semi")
            .groupBy("store_nbr", "date").agg(F.min(F.struct("choice", "model", "h", "forecast")).alias("best"))
            .select("store_nbr", "date", "best.model", "best.h", "best.forecast"))


#: Days after which a day of history counts half as much in a request's forecast.
HALF_LIFE = 240


def request_forecasts(train: DataFrame, requests: DataFrame, half_life: float = HALF_LIFE) -> DataFrame:
    """A forecast for every request id from its store and family's history.

    Squared log error is smallest, for a constant forecast, at the mean of
    ``log1p(sales)``; so each request gets ``expm1`` of that mean over all days
    on which its store and family have a line, recent days weighing more.
    Lines are sparse (a store-day carries only some families), so a day
    without a line is not read as zero.  Only a store and family that never
    had a line is forecast as 0.
    """
    last = train.agg(F.max("date").alias("d")).first()["d"]
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(last), "date") / half_life)
    level = (train.groupBy("store_nbr", "family", "date")
             .agg(F.sum("sales").cast("double").alias("s"))
             .withColumn("w", weight)
             .groupBy("store_nbr", "family")
             .agg((F.sum(F.col("w") * F.log1p(F.greatest(F.coalesce("s", F.lit(0.0)), F.lit(0.0))))
                   / F.sum("w")).alias("level")))
    return (requests.select("id", "store_nbr", "family")
            .join(level, ["store_nbr", "family"], "left")
            .select("id", F.expm1(F.coalesce(F.col("level"), F.lit(0.0))).alias("sales"))
            .dropDuplicates(["id"]))


def sales_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every forecast request and write ``id,sales`` CSV files.

    Each output part carries the header, as Spark's CSV writer does; the
    written files are read back and returned.
    """
    t = Tables(spark, data_dir)
    answers = request_forecasts(t.train, t.forecast_requests)
    return save_version(answers, table_dir(spark, f"sales_submission/{source_tag(data_dir)}"), "csv", header=True)


def sales_forecast_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """A low, middle and high sales figure for every forecast request."""
    t = Tables(spark, data_dir)
    return ranges.sales_forecast_ranges(t.train, t.forecast_requests)


#: Days held out when backtesting the request forecaster.
HOLDOUT_DAYS = 16


def request_backtest(train: DataFrame, holdout_days: int = HOLDOUT_DAYS,
                     half_life: float = HALF_LIFE) -> DataFrame:
    """RMSLE of the request forecaster on the last ``holdout_days`` days.

    Every store-family-day with lines in the held-out window becomes a
    request, forecast from the history before the window only, and is
    scored against its summed sales (negatives as 0).  One row per store
    and family: ``n_days`` scored and ``rmsle``.
    """
    last = train.agg(F.max("date").alias("d")).first()["d"]
    cut = F.date_sub(F.lit(last), holdout_days)
    held = (train.filter(F.col("date") > cut)
            .groupBy("store_nbr", "family", "date")
            .agg(F.greatest(F.coalesce(F.sum("sales").cast("double"), F.lit(0.0)), F.lit(0.0)).alias("actual"))
            .withColumn("id", F.xxhash64("store_nbr", "family", "date")))
    answers = request_forecasts(train.filter(F.col("date") <= cut), held, half_life)
    scored = held.join(answers, "id")
    err = F.pow(F.log1p("sales") - F.log1p("actual"), 2)
    return (scored.groupBy("store_nbr", "family")
            .agg(F.count(F.lit(1)).alias("n_days"), F.sqrt(F.avg(err)).alias("rmsle")))


def submission_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the answer-file method forecasts the last 16 days of history."""
    return request_backtest(Tables(spark, data_dir).train)

"""One regression model across all store series.

Features of a store-day, all known at forecast time for a 28-day horizon:

* sales at exactly 28, 35 and 42 days back and the mean of days 28-34 and
  28-55 back (``log1p`` scale), and tickets 28 days back;
* weekday and month indicators;
* observed national, regional (the store's state) and local (its city)
  holidays on the day itself -- the calendar is known ahead;
* items on promotion that day (planned for future days);
* the latest oil price of 28 days earlier.

Lags use day-range windows per store, so irregular series and the gap to
future request dates are handled without a regular grid.  The target is
``log1p(sales)``; MLlib's ``LinearRegression`` solves the normal equations
in one distributed aggregate, so a fit costs one pass over the training
rows however many series there are.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_panel.functions.asof import latest_known
from retail_panel.functions.sizing import (DEFAULT_BROADCAST_ROWS, bounded_broadcast, broadcast_when,
                                          has_at_most)
from retail_panel.operators import holidays as hol

LAG_DAYS = (28, 35, 42)


def _day_window(lo: int, hi: int):
    return Window.partitionBy("store_nbr").orderBy(F.unix_date("date")).rangeBetween(lo, hi)


def holiday_flags(stores: DataFrame, holidays: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Observed holiday days per scope, over the whole calendar (future
    days included), as small (key, flag) tables."""
    obs = hol.observed_holidays(holidays, None, None)
    nat = obs.filter(F.col("locale") == hol.NATIONAL).select("date").distinct() \
        .withColumn("hol_national", F.lit(1.0))
    reg = obs.filter(F.col("locale") == hol.REGIONAL) \
        .select("date", F.col("locale_name").alias("state")).distinct().withColumn("hol_regional", F.lit(1.0))
    loc = obs.filter(F.col("locale") == hol.LOCAL) \
        .select("date", F.col("locale_name").alias("city")).distinct().withColumn("hol_local", F.lit(1.0))
    return nat, reg, loc


FEATURES = (["lag28", "lag35", "lag42", "mean_28_34", "mean_28_55", "has_lag", "tickets_lag28",
             "promo", "oil_price", "hol_national", "hol_regional", "hol_local"]
            + [f"dow_{d}" for d in range(1, 8)] + [f"month_{m}" for m in range(1, 13)])


def regression_features(days: DataFrame, stores: DataFrame, holidays: DataFrame,
                        oil: DataFrame) -> DataFrame:
    """Feature rows for ``days`` (store_nbr, date, sales_sum,
    onpromotion_sum, transactions_sum), past and future alike."""
    y = F.log1p(F.greatest(F.col("sales_sum"), F.lit(0.0)))
    base = days.withColumn("_ly", y).withColumn(
        "_lt", F.log1p(F.greatest(F.col("transactions_sum").cast("double"), F.lit(0.0))))
    lags = [F.max("_ly").over(_day_window(-k, -k)).alias(f"lag{k}") for k in LAG_DAYS]
    feats = base.select(
        "store_nbr", "date", "sales_sum", F.col("_ly").alias("label"), *lags,
        F.avg("_ly").over(_day_window(-34, -28)).alias("mean_28_34"),
        F.avg("_ly").over(_day_window(-55, -28)).alias("mean_28_55"),
        F.max("_lt").over(_day_window(-28, -28)).alias("tickets_lag28"),
        F.log1p(F.greatest(F.coalesce(F.col("onpromotion_sum").cast("double"), F.lit(0.0)),
                           F.lit(0.0))).alias("promo"))
    nat, reg, loc = holiday_flags(stores, holidays)
    # The flag tables come from the holiday table and can only be smaller.
    # Prices have one row a day.
    prices = latest_known(days, oil.select("date", F.col("dcoilwtico").alias("oil_price")), "oil_price", LAG_DAYS[0])
    small_calendar = has_at_most(holidays, DEFAULT_BROADCAST_ROWS)
    feats = (feats.join(bounded_broadcast(stores.select("store_nbr", "city", "state")), "store_nbr", "left")
             .join(broadcast_when(nat, small_calendar), "date", "left")
             .join(broadcast_when(reg, small_calendar), ["date", "state"], "left")
             .join(broadcast_when(loc, small_calendar), ["date", "city"], "left")
             .join(prices, "date", "left"))
    fill = {c: 0.0 for c in ["lag28", "lag35", "lag42", "mean_28_34", "mean_28_55", "tickets_lag28",
                             "hol_national", "hol_regional", "hol_local", "oil_price"]}
    dow, month = F.dayofweek("date"), F.month("date")
    return (feats.withColumn("has_lag", F.col("mean_28_55").isNotNull().cast("double"))
            .fillna(fill)
            .select("store_nbr", "date", "sales_sum", "label", *[c for c in FEATURES if not c.startswith(("dow_", "month_"))],
                    *[(dow == d).cast("double").alias(f"dow_{d}") for d in range(1, 8)],
                    *[(month == m).cast("double").alias(f"month_{m}") for m in range(1, 13)]))


def estimator(model_name: str, reg_param: float = 1e-3):
    """The MLlib regressor behind a candidate name.

    ``linear_regression`` solves the normal equations in one pass;
    ``random_forest`` and ``gradient_boosted_trees`` grow trees with one
    distributed pass per level (slower, but they capture interactions).
    """
    if model_name == "linear_regression":
        return LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                                elasticNetParam=0.0, solver="normal")
    if model_name == "random_forest":
        return RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=30,
                                     maxDepth=8, seed=123)
    if model_name == "gradient_boosted_trees":
        return GBTRegressor(featuresCol="features", labelCol="label", maxIter=30, maxDepth=5, seed=123)
    raise ValueError(f"unknown regression model {model_name!r}")


def fit_and_forecast(features: DataFrame, windows: DataFrame, model_name: str = "linear_regression",
                     reg_param: float = 1e-3) -> DataFrame:
    """Fit one model per fold on every store's training days and forecast
    its test days.

    ``windows`` holds ``store_nbr, fold, cutoff, test_start, test_end``.
    Forecasts are ``expm1`` of the prediction, floored at zero.
    """
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    w = bounded_broadcast(windows.select("store_nbr", "fold", "cutoff", "test_start", "test_end"))
    per_fold = features.join(w, "store_nbr")
    outputs = []
    for row in windows.select("fold").distinct().orderBy("fold").collect():
        fold = row["fold"]
        rows = per_fold.filter(F.col("fold") == fold)
        train = assembler.transform(rows.filter((F.col("date") <= F.col("cutoff"))
                                                & F.col("label").isNotNull()))
        test = assembler.transform(rows.filter(F.col("date").between(F.col("test_start"), F.col("test_end"))))
        model = estimator(model_name, reg_param).fit(train)
        pred = model.transform(test)
        outputs.append(pred.select(
            "store_nbr", F.col("fold").cast("int").alias("fold"), F.lit(model_name).alias("model"), "date",
            (F.datediff("date", "test_start") + 1).cast("int").alias("h"),
            F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("forecast")))
    out = outputs[0]
    for o in outputs[1:]:
        out = out.unionByName(o)
    return out

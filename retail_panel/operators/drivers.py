"""What each driver of sales is worth to a forecast made 28 days ahead."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_panel.operators.regression import FEATURES, estimator

#: The predictors that hold each driver's data.
DRIVERS = {
    "promotions": ["promo"],
    "holidays": ["hol_national", "hol_regional", "hol_local"],
    "oil": ["oil_price"],
    "transactions": ["tickets_lag28"],
}


def driver_value(features: DataFrame, last, horizon: int = 28, n_folds: int = 3) -> DataFrame:
    """Backtest one regression with all drivers, and with each of them withheld.

    ``features`` are rows of :func:`regression.regression_features`; ``last`` is
    the last sales date.  Fold ``k`` tests the ``horizon`` days that end ``horizon *
    (k - 1)`` days before it and trains on the days before those.  ``n`` counts
    the test rows with sales of 0 or more, all of which are scored.  ``rmsle`` is
    null without test rows or earlier days; ``rmsle_change`` is what withholding
    adds to it.

    A linear model is a weighted sum of columns, so one pass over the test rows
    scores all of them.
    """
    age = F.datediff(F.lit(last).cast("date"), "date")
    known = features.withColumn("age", age).filter(F.col("label").isNotNull())
    trained = known.agg(*[F.count_if(F.col("age") >= horizon * fold) for fold in range(1, n_folds + 1)]).first()
    reports = []
    for fold in range(1, n_folds + 1):
        tested = F.col("age").between(horizon * (fold - 1), horizon * fold - 1) & (F.col("sales_sum") >= 0)
        training = known.filter(F.col("age") >= horizon * fold).select("label", *FEATURES).persist()
        scores = {}
        for left_out in ("none", *DRIVERS):
            columns = [name for name in FEATURES if name not in DRIVERS.get(left_out, ())]
            forecast = _fitted(training, columns) if trained[fold - 1] else F.lit(None).cast("double")
            error = F.greatest(forecast, F.lit(0.0)) - F.col("label")
            scores[left_out] = F.sqrt(F.avg(F.when(tested & forecast.isNotNull(), error * error)))
        training.unpersist()
        reports += [F.struct(F.lit(fold).alias("fold"), F.lit(left_out).alias("left_out"), F.count_if(tested).alias("n"),
                             score.alias("rmsle"), (score - scores["none"]).alias("rmsle_change")) for left_out, score in scores.items()]
    return known.agg(F.array(*reports).alias("rows")).select(F.inline("rows"))


def _fitted(training: DataFrame, columns: list[str]) -> Column:
    """The forecast of ``log1p(sales)``, as an expression of the feature columns."""
    assembled = VectorAssembler(inputCols=columns, outputCol="features").transform(training)
    model = estimator("linear_regression").fit(assembled)
    forecast = F.lit(float(model.intercept))
    for name, weight in zip(columns, model.coefficients.toArray(), strict=True):
        forecast = forecast + F.col(name) * F.lit(float(weight))
    return forecast

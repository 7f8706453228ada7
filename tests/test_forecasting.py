"""Forecasting jobs without a closed-form answer: invariants and leakage."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
from pyspark.sql import functions as F

from retail_panel.operators import forecast, regression, series
from retail_panel.plans import forecasting
from retail_panel.sources.tables import read_table


def _dir(sf="sf0.001"):
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def test_submission_answers_every_request_once(spark):
    out = forecasting.sales_submission(spark, _dir()).toPandas()
    req = read_table(spark, _dir(), "forecast_requests").select("id").distinct().toPandas()
    assert sorted(out["id"]) == sorted(req["id"])
    assert out["sales"].notna().all() and np.isfinite(out["sales"]).all() and (out["sales"] >= 0).all()


def test_submission_zero_without_history(spark):
    # Made-up request for a family the store never sold.
    train = spark.createDataFrame(
        [(1, dt.date(2017, 8, 1), 1, "A", 4.0, 0), (2, dt.date(2017, 8, 2), 1, "A", 6.0, 0)],
        "id long, date date, store_nbr long, family string, sales double, onpromotion int"
    ).withColumn("sales", F.col("sales").cast("decimal(10,3)"))
    req = spark.createDataFrame([(10, dt.date(2017, 8, 3), 1, "A", 0), (11, dt.date(2017, 8, 3), 1, "Z", 0)],
                                "id long, date date, store_nbr long, family string, onpromotion int")
    got = {r["id"]: r["sales"] for r in forecasting.request_forecasts(train, req).collect()}
    assert got[11] == 0.0 and got[10] > 0


def test_leaderboard_ranks_are_a_permutation(spark):
    board = forecasting.model_leaderboard(spark, _dir()).toPandas()
    for _, g in board.groupby("store_nbr"):
        assert sorted(g["rank"]) == list(range(1, len(g) + 1))
        assert g["is_best"].sum() == 1
        best = g[g.is_best].iloc[0]
        scored = g[g.mean_rmsle.notna()]
        assert best["mean_rmsle"] == scored["mean_rmsle"].min()
    assert {"naive", "ses", "holt_winters", "linear_regression"} <= set(board["model"])


def test_best_model_forecast_uses_winner_on_requested_days(spark):
    fc = forecasting.best_model_forecast(spark, _dir()).toPandas()
    board = forecasting.model_leaderboard(spark, _dir()).toPandas()
    winners = dict(zip(board[board.is_best].store_nbr, board[board.is_best].model))
    req = read_table(spark, _dir(), "forecast_requests").select("store_nbr", "date").distinct().toPandas()
    assert len(fc) > 0
    for _, r in fc.iterrows():
        assert winners[r["store_nbr"]] == r["model"] and r["forecast"] >= 0
    assert set(map(tuple, fc[["store_nbr", "date"]].values)) <= set(map(tuple, req.values))


def _perturb_after_cutoffs(grid, folds):
    # Scale every value after the fold-1 cutoff; earlier folds see nothing of it.
    cut = folds.filter("fold = 1").select("store_nbr", "cutoff")
    return (grid.join(cut, "store_nbr", "left")
            .withColumn("sales_sum", F.when(F.col("date") > F.col("cutoff"), F.col("sales_sum") * 7 + 1)
                        .otherwise(F.col("sales_sum")))
            .drop("cutoff"))


def test_backtests_do_not_leak_test_days(spark):
    t_train, t_tx = read_table(spark, _dir("sf0.01"), "train"), read_table(spark, _dir("sf0.01"), "store_transactions")
    grid = series.daily_grid(series.store_daily_totals(t_train, t_tx))
    folds = series.backtest_folds(grid)
    changed = _perturb_after_cutoffs(grid, folds)

    def rows(g):
        base = forecast.baseline_forecasts(g, folds)
        stat = forecasting.statistical_candidates(g, folds)
        return {(r[0], r[1], r[2], r[3]): r[5] for r in base.unionByName(stat).collect()}

    a, b = rows(grid), rows(changed)
    assert a.keys() == b.keys()
    assert all(math.isclose(a[k], b[k], rel_tol=1e-9, abs_tol=1e-9) for k in a)


def test_regression_features_only_look_back_28_days(spark):
    days = spark.createDataFrame(
        [(1, dt.date(2016, 1, 1) + dt.timedelta(days=i), float(i), 0, 10) for i in range(80)],
        "store_nbr long, date date, sales_sum double, onpromotion_sum long, transactions_sum long")
    stores = spark.createDataFrame([(1, "Sol", "Luna", "A", 1)], "store_nbr long, city string, state string, type string, cluster int")
    hol = spark.createDataFrame([], "date date, type string, locale string, locale_name string, description string, transferred string")
    oil = spark.createDataFrame([(dt.date(2016, 1, 1), 30.0)], "date date, dcoilwtico double")
    feats = {r["date"]: r for r in regression.regression_features(days, stores, hol, oil).collect()}
    d = dt.date(2016, 1, 1) + dt.timedelta(days=60)
    assert math.isclose(feats[d]["lag28"], math.log1p(32.0))
    assert math.isclose(feats[d]["mean_28_34"], np.mean(np.log1p(np.arange(26, 33, dtype=float))))
    assert feats[d]["oil_price"] == 30.0


def test_request_forecasts_beat_simple_rules_on_held_out_days(spark):
    train = read_table(spark, _dir("sf0.01"), "train")
    last = train.agg(F.max("date")).first()[0]
    cut = last - dt.timedelta(days=16)
    history = train.filter(F.col("date") <= F.lit(cut))
    held = (train.filter(F.col("date") > F.lit(cut))
            .groupBy("store_nbr", "family", "date")
            .agg(F.greatest(F.coalesce(F.sum("sales").cast("double"), F.lit(0.0)), F.lit(0.0)).alias("actual"))
            .withColumn("id", F.xxhash64("store_nbr", "family", "date")))
    requests = held.select("id", "date", "store_nbr", "family", F.lit(0).alias("onpromotion"))
    ours = forecasting.request_forecasts(history, requests)
    recent = (history.filter(F.col("date") > F.lit(cut - dt.timedelta(days=28)))
              .groupBy("store_nbr", "family").agg((F.sum("sales").cast("double") / 28).alias("m")))
    scored = (held.join(ours, "id")
              .join(recent, ["store_nbr", "family"], "left")
              .select("actual", "sales", F.coalesce("m", F.lit(0.0)).alias("mean28")))

    def rmsle(col):
        return F.sqrt(F.avg(F.pow(F.log1p(F.greatest(col, F.lit(0.0))) - F.log1p("actual"), 2)))

    row = scored.agg(rmsle(F.col("sales")).alias("ours"), rmsle(F.lit(0.0)).alias("zero"),
                     rmsle(F.col("mean28")).alias("mean28")).first()
    assert row["ours"] < row["zero"] and row["ours"] < row["mean28"], row


def test_linear_trend_extends_a_line(spark):
    days = [dt.date(2016, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    grid = spark.createDataFrame([(1, d, 10.0 + 2 * i) for i, d in enumerate(days)],
                                 "store_nbr long, date date, sales_sum double")
    folds = spark.createDataFrame([(1, 1, days[29], days[30], days[39])],
                                  "store_nbr long, fold int, cutoff date, test_start date, test_end date")
    out = {r["h"]: r["forecast"] for r in forecast.linear_trend_forecasts(grid, folds).collect()}
    assert len(out) == 10 and all(math.isclose(out[h], 10.0 + 2 * (29 + h), rel_tol=1e-9) for h in out)


def test_theta_follows_a_straight_line():
    from retail_panel.operators.statistical import fit_theta
    for n in (200, 1600):
        line = np.arange(100.0, 100.0 + n)
        assert abs(fit_theta(line, 1)[0] - (100 + n)) < 0.01 * (100 + n)


def test_old_history_still_gives_a_forecast(spark):
    from datetime import date

    from retail_panel.plans.forecasting import request_forecasts
    lines = spark.createDataFrame([(1, "A", date(2015, 1, 5), 50.0), (2, "A", date(2017, 8, 1), 9.0)],
                                  "store_nbr long, family string, date date, sales double")
    asked = spark.createDataFrame([(7, 1, "A"), (8, 3, "A")], "id long, store_nbr long, family string")
    got = {row.id: row.sales for row in request_forecasts(lines, asked).collect()}
    assert abs(got[7] - 50) < 1e-6 and got[8] == 0


def test_young_and_new_stores_get_a_forecast_for_every_requested_day(spark, tmp_path):
    # One requested store keeps 39 days of its history, another none.
    for name in os.listdir(_dir()):
        if name != "train.parquet":
            os.symlink(os.path.join(_dir(), name), tmp_path / name)
    train = read_table(spark, _dir(), "train")
    asked = read_table(spark, _dir(), "forecast_requests").select("store_nbr", "date").distinct().toPandas()
    last = {r.store_nbr: r.d for r in train.groupBy("store_nbr").agg(F.max("date").alias("d")).collect()}
    young, new = sorted(set(asked["store_nbr"]) & set(last))[:2]
    cut = last[young] - dt.timedelta(days=38)
    train.filter((F.col("store_nbr") != new) & ((F.col("store_nbr") != young) | (F.col("date") >= F.lit(cut)))
                 ).write.parquet(str(tmp_path / "train.parquet"))
    got = forecasting.best_model_forecast(spark, str(tmp_path)).toPandas()
    assert sorted(map(tuple, got[["store_nbr", "date"]].values)) == sorted(map(tuple, asked.values))
    assert np.isfinite(got["forecast"]).all() and (got["forecast"] >= 0).all()
    assert set(got[got.store_nbr == young].model) == {"seasonal_naive"}
    assert set(got[got.store_nbr == new].model) == {"linear_regression"}

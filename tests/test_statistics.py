"""Quantiles, approximate aggregates and fitted models against brute force."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from retail_panel.operators import approx, quantiles, statistical
from retail_panel.plans import reports
from retail_panel.sources.tables import read_table


def _linear_quantile(values, p):
    v = sorted(values)
    pos = p * (len(v) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return v[lo] + (pos - lo) * (v[hi] - v[lo])


def test_exact_quantiles_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    vals = {"g1": rng.lognormal(3, 1, 3000).round(3), "g2": rng.integers(0, 20, 2500).astype(float),
            "g3": np.array([5.0])}
    rows = [(g, float(x)) for g, xs in vals.items() for x in xs]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.25, 0.5, 0.75]
    counts = quantiles.counted(df, ["g"], "v")
    got = {r["g"]: r for r in quantiles.exact_quantiles(counts, ["g"], probs, ["a", "b", "c"]).collect()}
    for g, xs in vals.items():
        for col, p in zip("abc", probs):
            assert math.isclose(got[g][col], _linear_quantile(xs, p), rel_tol=1e-12), (g, p)
        assert got[g]["n"] == len(xs)


@pytest.mark.parametrize("slices", [1, 7, 300])
def test_quantiles_over_many_ranges_equal_brute_force(spark, slices):
    rng = np.random.default_rng(11)
    vals = {"smooth": rng.normal(100, 15, 4000).round(2), "ties": rng.integers(0, 5, 3000).astype(float),
            "skewed": np.concatenate([np.full(2000, 1.0), rng.lognormal(0, 3, 2000)])}
    rows = [(g, float(x)) for g, xs in vals.items() for x in xs]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    counts = quantiles.counted(df, ["g"], "v")
    assert counts.filter("g = 'ties'").count() == 5  # repeated values are one row
    got = {r["g"]: r for r in quantiles.exact_quantiles(counts, ["g"], probs, [f"p{i}" for i in range(5)], slices).collect()}
    for g, xs in vals.items():
        for i, p in enumerate(probs):
            assert math.isclose(got[g][f"p{i}"], _linear_quantile(xs, p), rel_tol=1e-12), (g, p)


def test_approx_family_counts_within_five_percent(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    train, stores = read_table(spark, data_dir, "train"), read_table(spark, data_dir, "stores")
    est = {(r["kind"], r["member"]): r["approx_count"]
           for r in approx.approx_family_counts(train, stores).collect()}
    exact_store = {str(r[0]): r[1] for r in train.groupBy("store_nbr").agg(F.count_distinct("family")).collect()}
    exact_city = {r[0]: r[1] for r in train.join(stores, "store_nbr").groupBy("city")
                  .agg(F.count_distinct("store_nbr")).collect()}
    for m, n in exact_store.items():
        assert abs(est[("families_per_store", m)] - n) <= max(1, round(0.05 * n))
    for m, n in exact_city.items():
        assert abs(est[("stores_per_city", m)] - n) <= max(1, round(0.05 * n))


def test_approx_sales_deciles_within_rank_bound(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    train = read_table(spark, data_dir, "train")
    out = approx.approx_sales_quantiles(train).toPandas()
    values = train.filter("sales is not null").select("family", F.col("sales").cast("double").alias("s")).toPandas()
    for fam, grp in out.groupby("family"):
        xs = np.sort(values.loc[values.family == fam, "s"].to_numpy())
        n = len(xs)
        assert (grp["n"] == n).all()
        assert grp.sort_values("q")["value"].is_monotonic_increasing
        for q, v in zip(grp["q"], grp["value"]):
            lo, hi = np.searchsorted(xs, v, "left"), np.searchsorted(xs, v, "right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_approx_box_stats_follow_the_rank_rule(spark):
    from retail_panel.operators import series
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    daily = series.store_daily_totals(read_table(spark, data_dir, "train"),
                                      read_table(spark, data_dir, "store_transactions"))
    values = series._long_measures(daily).filter("value is not null").toPandas()
    got = reports.approx_seasonal_box_stats(spark, data_dir).toPandas()
    exact = reports.seasonal_box_stats(spark, data_dir).toPandas().set_index(["grouping", "grp", "measure"])
    for _, r in got.iterrows():
        xs = np.sort(values[(values.grouping == r.grouping) & (values.grp == r.grp)
                            & (values.measure == r.measure)]["value"].to_numpy())
        n = len(xs)
        assert r.n == n == exact.loc[(r.grouping, r.grp, r.measure), "n"]
        for col, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            v = r[col]
            lo, hi = np.searchsorted(xs, v, "left"), np.searchsorted(xs, v, "right") - 1
            assert hi >= lo, "quartile must be one of the group's values"
            target = p * (n - 1)
            assert lo - 0.01 * n - 1e-9 <= target <= hi + 0.01 * n + 1e-9
        iqr = r.q3 - r.q1
        lf, uf = r.q1 - 1.5 * iqr, r.q3 + 1.5 * iqr
        assert math.isclose(r.lower_fence, lf, abs_tol=1e-9) and math.isclose(r.upper_fence, uf, abs_tol=1e-9)
        inside = xs[(xs >= lf) & (xs <= uf)]
        assert r.whisker_low == inside.min() and r.whisker_high == inside.max()
        assert r.outliers == n - len(inside)


def _group(values, cutoff="2016-03-01"):
    dates = pd.date_range(end=cutoff, periods=len(values), freq="D")
    return pd.DataFrame({"store_nbr": 1, "fold": 1, "date": dates.date, "value": values,
                         "cutoff": pd.Timestamp(cutoff).date()})


def test_models_on_known_series():
    const = statistical.forecast_group(_group(np.full(120, 50.0)), 28)
    assert set(const["model"]) == set(statistical.STAT_MODELS)
    assert np.allclose(const[const.model != "ar7"]["forecast"], 50.0, atol=1e-6)
    assert np.allclose(const[const.model == "ar7"]["forecast"], 50.0, rtol=1e-3)
    line = statistical.forecast_group(_group(np.arange(200, dtype=float) + 100), 10)
    holt = line[line.model == "holt"]["forecast"].to_numpy()
    assert holt[0] == pytest.approx(300, rel=0.01) and np.all(np.diff(holt) > 0)
    week = np.tile([10, 10, 10, 10, 10, 40, 40], 30).astype(float)
    hw = statistical.forecast_group(_group(week), 14)
    f = hw[hw.model == "holt_winters"]["forecast"].to_numpy()
    expect = np.tile([10, 10, 10, 10, 10, 40, 40], 2)
    assert np.allclose(f, expect, atol=2.0)
    gaps = _group(np.where(np.arange(60) % 3 == 0, np.nan, 5.0))
    assert len(statistical.forecast_group(gaps, 7)) == 7 * len(statistical.STAT_MODELS)
    assert statistical.forecast_group(_group(np.full(10, np.nan)), 7).empty


def test_a_model_that_fails_keeps_its_rows(monkeypatch):
    def fails(y, horizon):
        raise ValueError("made up for the test")
    monkeypatch.setitem(statistical.FITTERS, "holt", fails)
    monkeypatch.setitem(statistical.FITTERS, "theta", lambda y, horizon: [np.inf] * horizon)
    found = statistical.forecast_group(_group(np.arange(100, dtype=float)), 7).groupby("model")["forecast"].count()
    assert found.to_dict() == {name: 0 if name in ("holt", "theta") else 7 for name in statistical.STAT_MODELS}


def test_series_are_smoothed_together_as_if_alone(monkeypatch):
    # Made-up series of different lengths, with gaps, and one without a value.
    pick = np.random.default_rng(3)
    series = [np.where(pick.random(n) < 0.1, np.nan, pick.gamma(2, 50, n)) for n in (90, 1, 13, 14, 200, 90, 29)]
    series[1][0] = 4.0
    alone = [statistical.forecast_series([y], [h])[0] for h, y in enumerate(series, 5)]
    calls, smoothed = [], statistical.smoothed
    monkeypatch.setattr(statistical, "smoothed", lambda ys: calls.append(len(ys)) or smoothed(ys))
    *together, nothing = statistical.forecast_series([*series, np.full(9, np.nan)], [*range(5, 12), 5])
    assert calls == [7] and nothing is None
    for one, other in zip(alone, together, strict=True):
        np.testing.assert_array_equal(one, other)

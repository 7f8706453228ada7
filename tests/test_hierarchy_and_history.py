"""Reconciled forecasts, the value of drivers, model-ready features, revisions,
closures and produced tables, on rows made up here and on the test tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from retail_panel.operators import closures, drivers, reconcile, seasonal, series
from retail_panel.plans import enrichment, forecasting, loading, reports
from retail_panel.plans.output import current_version, source_tag, table_dir
from retail_panel.sources import merge, revisions
from retail_panel.sources.tables import (HOLIDAYS_EVENTS, STORE_TRANSACTIONS, STORES,
                                         TRAIN, Tables)
from tests.compare import assert_same_rows, spark_rows

D = dt.date
DAY = dt.timedelta(days=1)


def stores_of(spark):
    # One city lies in two states, and store 5 never sold anything.
    return spark.createDataFrame([(1, "Sol", "Luna", "A", 1), (2, "Sol", "Luna", "A", 1), (3, "Mar", "Luna", "B", 2),
                                  (4, "Sol", "Norte", "B", 2), (5, "Rio", "Norte", "C", 3)], STORES)


def sales_of(spark, sales, days=60):
    """Lines of stores 1 to 4 and an unlisted one; ``sales(store, day)`` gives their sales."""
    rows = [(i * 10 + s, D(2016, 1, 1) + i * DAY, s, "A", Decimal(str(sales(s, i))), 0) for i in range(days) for s in (1, 2, 3, 4, 9)]
    return spark.createDataFrame(rows, TRAIN)


def check_sums(rows, stores):
    found = {(r.level, r.member, r.date): r for r in rows}
    sums = defaultdict(float)
    for store in stores:
        for day in {r.date for r in rows}:
            value = found["store", str(store.store_nbr), day].forecast
            for key in (("country", None), ("state", store.state), ("city", store.city)):
                sums[(*key, day)] += value
    for key, total in sums.items():
        assert math.isclose(found[key].forecast, total, rel_tol=1e-9, abs_tol=1e-9), key
    assert len(found) == len(rows) == len(sums) + len(stores) * 28
    assert all(math.isfinite(v) and v >= 0 for r in rows for v in (r.base_forecast, r.forecast))
    return found


def test_reconciled_levels_add_up(spark):
    stores = stores_of(spark)
    rows = reconcile.reconciled_forecast(sales_of(spark, lambda s, i: (s * 7 + i * i) % 31), stores).collect()
    found = check_sums(rows, stores.collect())
    assert min(r.date for r in rows) == D(2016, 3, 1) and max(r.date for r in rows) == D(2016, 3, 28)
    assert any(abs(r.forecast - r.base_forecast) > 0.01 for r in rows)
    assert found["store", "5", D(2016, 3, 1)].forecast == 0


def test_forecasts_that_add_up_stay(spark):
    stores = stores_of(spark)
    rows = reconcile.reconciled_forecast(sales_of(spark, lambda s, i: s * 10 + i % 7), stores).collect()
    check_sums(rows, stores.collect())
    for r in rows:
        assert math.isclose(r.forecast, r.base_forecast, rel_tol=1e-9), r


def test_reconciled_forecast_of_no_sales(spark):
    assert reconcile.reconciled_forecast(spark.createDataFrame([], TRAIN), stores_of(spark)).count() == 0


def test_reconciled_forecast_beats_the_last_value(spark, medium_dir):
    """Held-out days: forecasts from earlier days against what was sold, for every level."""
    t = Tables(spark, medium_dir)
    cut = t.train.agg(F.date_sub(F.max("date"), 28)).first()[0]
    rows = reconcile.reconciled_forecast(t.train.filter(F.col("date") <= cut), t.stores).collect()
    check_sums(rows, t.stores.collect())
    daily = t.train.groupBy("store_nbr", "date").agg(F.sum("sales").cast("double").alias("sales"))
    places = reconcile.members(t.stores)
    actual = {(r.level, r.member or None, r.date): r.sales for r in
              daily.join(places, "store_nbr").groupBy("level", "member", "date").agg(F.sum("sales").alias("sales")).collect()}

    def rmsle(forecast):
        errors = [(math.log1p(max(forecast(r), 0)) - math.log1p(max(actual[key], 0))) ** 2
                  for r in rows if actual.get(key := (r.level, r.member, r.date)) is not None]
        return math.sqrt(sum(errors) / len(errors))

    last = {}
    for (level, member, date), value in sorted(actual.items(), key=lambda item: item[0][2]):
        if date <= cut and value is not None:
            last[level, member] = value
    ours = rmsle(lambda r: r.forecast)
    assert ours < 0.6 and ours < 0.9 * rmsle(lambda r: last.get((r.level, r.member), 0))


def test_withheld_and_later_data_change_nothing(spark, small_dir):
    t = Tables(spark, small_dir)
    last = t.train.agg(F.max("date")).first()[0]
    listed = t.train.filter(F.col("store_nbr") <= 6)

    def value(train, oil, transactions):
        days = series.store_daily_totals(train, transactions)
        rows = forecasting.regression.regression_features(days, t.stores, t.holidays_events, oil)
        return {(r.fold, r.left_out): r for r in drivers.driver_value(rows, last).collect()}

    plain = value(listed, t.oil_prices, t.store_transactions)
    assert len(plain) == 15 and all(plain[fold, "none"].rmsle_change == 0 for fold in (1, 2, 3))
    assert {r.n for r in plain.values()} and all(0 < r.rmsle < 2 for r in plain.values())
    # Every oil price changes: only the rows without oil stay as they are.
    oil = t.oil_prices.withColumn("dcoilwtico", F.col("dcoilwtico") * F.abs(F.sin(F.unix_date("date"))))
    other = value(listed, oil, t.store_transactions)
    assert all(math.isclose(other[f, "oil"].rmsle, plain[f, "oil"].rmsle, rel_tol=1e-9) for f in (1, 2, 3))
    assert any(abs(other[f, "none"].rmsle - plain[f, "none"].rmsle) > 1e-9 for f in (1, 2, 3))
    # Oil prices and transactions of the latest test window change nothing.
    start = F.lit(last - 27 * DAY)
    oil = t.oil_prices.withColumn("dcoilwtico", F.when(F.col("date") < start, F.col("dcoilwtico")).otherwise(999.0))
    tickets = t.store_transactions.withColumn("transactions", F.when(F.col("date") < start, F.col("transactions")).otherwise(7))
    later = value(listed, oil, tickets)
    assert all(math.isclose(later[key].rmsle, plain[key].rmsle, rel_tol=1e-9) for key in plain)


def test_driver_value_without_history(spark, small_dir):
    t = Tables(spark, small_dir)
    last = t.train.agg(F.max("date")).first()[0]
    recent = t.train.filter((F.col("date") > last - 40 * DAY) & (F.col("store_nbr") <= 3))
    days = series.store_daily_totals(recent, t.store_transactions)
    rows = drivers.driver_value(forecasting.regression.regression_features(days, t.stores, t.holidays_events, t.oil_prices), last).collect()
    assert len(rows) == 15 and all((r.rmsle is None) == (r.fold > 1) for r in rows) and all(r.n == 0 for r in rows if r.fold == 3)


def test_history_rebuilds_every_earlier_state(spark, tmp_path):
    # Made-up lines: restated figures, a copy, a line without sales, a late line for an old day.
    rows = [(i, D(2016, 1 + i % 3, 1), i % 2, "A", Decimal(i * i % 17) if i % 11 else None, i) for i in range(1, 60)]
    lines = spark.createDataFrame([*rows, rows[4]], TRAIN)
    whole = revisions.add_loads(spark, lines, str(tmp_path / "whole"))
    parts = str(tmp_path / "parts")
    revisions.add_loads(spark, lines.filter("id % 5 = 0"), parts)
    earlier = revisions.read_history(spark, parts)
    before = spark_rows(earlier)
    revisions.add_loads(spark, lines.filter("id < 30"), parts)
    revisions.add_loads(spark, lines.filter("id = 59"), parts)
    assert_same_rows(spark_rows(revisions.add_loads(spark, lines, parts)), spark_rows(whole))
    assert_same_rows(spark_rows(earlier), before)  # still readable, and unchanged
    files = revisions.read_history(spark, parts).inputFiles()
    assert_same_rows(spark_rows(revisions.add_loads(spark, lines, parts)), spark_rows(whole))
    assert revisions.read_history(spark, parts).inputFiles() == files
    for n in (1, 10, 33, 59):
        state = revisions.as_loaded(whole, n).select(*merge.COLUMNS)
        assert_same_rows(spark_rows(state), spark_rows(merge.merge_in_batches(spark, lines.filter(F.col("id") <= n), str(tmp_path / f"m{n}"), 1)))
    assert revisions.add_loads(spark, lines.limit(0), str(tmp_path / "none")).count() == 0


def test_closures_agree_with_store_activity(spark, medium_dir):
    t = Tables(spark, medium_dir)
    periods = closures.store_closures(t.store_transactions, t.train, t.stores, t.holidays_events)
    activity = {r.store_nbr: (r.zero_days, r.holiday_zero_days) for r in reports.store_activity(spark, medium_dir).collect() if r.zero_days}
    sums = periods.groupBy("store_nbr").agg(F.sum("closed_days").alias("c"), F.sum("holiday_days").alias("h"))
    assert {r.store_nbr: (r.c, r.h) for r in sums.collect()} == activity
    rows = sorted(periods.collect())
    assert all(a.store_nbr != b.store_nbr or a.end_date < b.start_date for a, b in zip(rows, rows[1:]))
    assert all((r.end_date - r.start_date).days + 1 == r.closed_days + r.unknown_days for r in rows)


def test_closure_lasts_over_unknown_days(spark):
    counts = [0, None, 0, 5, 0, 0]  # and no row on the seventh day
    rows = [(D(2016, 5, 1 + i), 1, n) for i, n in enumerate(counts)] + [(D(2016, 5, 8), 1, 0), (D(2016, 5, 8), 1, 0)]
    train = spark.createDataFrame([(1, D(2016, 5, 3), 1, "A", Decimal(2), 0), (2, D(2016, 5, 3), 1, "B", Decimal(2), 0), (3, D(2016, 5, 5), 1, "B", Decimal(0), 0)], TRAIN)
    out = closures.store_closures(spark.createDataFrame(rows, STORE_TRANSACTIONS), train, stores_of(spark), spark.createDataFrame([], HOLIDAYS_EVENTS))
    assert sorted(tuple(r) for r in out.collect()) == [(1, D(2016, 5, 1), D(2016, 5, 3), 2, 1, 0, 1), (1, D(2016, 5, 5), D(2016, 5, 8), 3, 1, 0, 0)]


def test_decomposition_adds_up(spark, small_dir):
    t = Tables(spark, small_dir)
    parts = seasonal.seasonal_decomposition(series.treat_outliers(series.store_daily_totals(t.train, t.store_transactions)))
    whole = F.abs(F.col("trend") + F.col("month_effect") + F.col("weekday_effect") + F.col("remainder") - F.col("sales_clipped"))
    assert parts.agg(F.max(whole)).first()[0] < 1e-6
    left = parts.groupBy("store_nbr", F.dayofweek("date")).agg(F.abs(F.avg("remainder")).alias("r"))
    assert left.agg(F.max("r")).first()[0] < 1e-6


def test_earlier_results_stay_readable(spark, small_dir, odd_dir):
    wide = enrichment.clean_wide_table(spark, small_dir)
    reports.numeric_downcast(spark, small_dir)
    answers = forecasting.sales_submission(spark, small_dir)
    others = forecasting.sales_submission(spark, odd_dir)
    forecasting.sales_submission(spark, small_dir)
    t = Tables(spark, small_dir)
    assert wide.count() == t.train.count()
    assert answers.count() == t.forecast_requests.count() and others.count() == Tables(spark, odd_dir).forecast_requests.count()
    latest = current_version(spark, table_dir(spark, f"clean_wide_table/{source_tag(small_dir)}"))
    assert latest.count() == wide.count() and latest.inputFiles() != wide.inputFiles()


def test_history_job_equals_one_load(spark, small_dir, tmp_path):
    job = loading.sales_revision_history(spark, small_dir)
    once = loading.sales_revision_history(spark, small_dir, str(tmp_path / "history"))
    assert_same_rows(spark_rows(job), spark_rows(once))

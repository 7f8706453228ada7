"""Small hand-made inputs with known answers."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retail_panel.operators import enrich, explore, forecast, geo, holidays, profile, series
from retail_panel.sources.tables import (HOLIDAYS_EVENTS, OIL_PRICES, PLACES, STORE_TRANSACTIONS,
                                         STORES, TRAIN)

D = dt.date


def _holidays(spark, rows):
    return spark.createDataFrame(rows, HOLIDAYS_EVENTS)


def test_observed_holidays_rules(spark):
    rows = [
        (D(2014, 5, 1), "Work Day", "National", "X", "a", "False"),
        (D(2014, 5, 2), "Holiday", "National", "X", "b", "True"),
        (D(2014, 5, 3), None, "Local", "C", "c", "False"),
        (D(2012, 12, 31), "Holiday", "National", "X", "d", "False"),
        (D(2013, 1, 1), "Holiday", "National", "X", "e", "False"),
        (D(2017, 8, 15), "Holiday", "National", "X", "f", "False"),
        (D(2015, 1, 1), "Transfer", "National", "X", "g", "False"),
    ]
    kept = sorted(r["description"] for r in holidays.observed_holidays(_holidays(spark, rows)).collect())
    assert kept == ["e", "f", "g"]


def test_city_labels_merge_and_clean(spark):
    rows = [(D(2016, 7, 24), t, "Local", "Porto", "x", "False")
            for t in ("Transfer", "Additional", "Additional")]
    labels = holidays.city_holiday_labels(_holidays(spark, rows)).collect()
    assert [(r["locale_name"], r["hols_type"]) for r in labels] == [("Porto", "Additional,Transfer")]


def test_national_label_prefers_event_by_type(spark):
    rows = [(D(2016, 1, 1), "Holiday", "National", "Land", "x", "False"),
            (D(2016, 1, 1), "Event", "National", "Land", "y", "False")]
    out = holidays.national_holiday_labels(_holidays(spark, rows)).collect()
    assert [(r["date"], r["type"]) for r in out] == [(D(2016, 1, 1), "Event")]


def test_wide_table_scopes_unknown_store_and_fill(spark):
    train = spark.createDataFrame([
        (1, D(2016, 1, 1), 1, "A", Decimal("1.000"), 0),
        (2, D(2016, 1, 1), 99, "A", Decimal("2.000"), 0),    # store missing from the list
        (3, D(2016, 1, 2), 1, "A", Decimal("3.000"), 0),
        (4, D(2016, 1, 3), 1, "A", Decimal("4.000"), 0),
    ], TRAIN)
    stores = spark.createDataFrame([(1, "Sol", "Sol", "A", 1)], STORES)  # city named like its state
    hol = _holidays(spark, [
        (D(2016, 1, 1), "Holiday", "National", "Land", "new year", "False"),
        (D(2016, 1, 2), "Holiday", "Local", "Sol", "city day", "False"),
        (D(2016, 1, 3), "Holiday", "Regional", "Sol", "state day", "False"),
        (D(2016, 1, 3), "Event", "Regional", "Sol", "state fair", "False"),
    ])
    oil = spark.createDataFrame([(D(2016, 1, 2), 30.0), (D(2016, 1, 2), 31.0)], OIL_PRICES)
    tx = spark.createDataFrame([(D(2016, 1, 3), 1, 100), (D(2016, 1, 3), 1, 100)], STORE_TRANSACTIONS)
    wide = enrich.wide_table(train, stores, hol, oil, tx)
    got = {r["id"]: r for r in wide.collect()}
    assert len(got) == 4 and wide.count() == 4
    assert got[2]["city"] is None and got[2]["nation_hols"] == "Yes" and got[2]["city_hols"] == "No"
    assert got[3]["city_hols"] == "Yes" and got[3]["state_hols"] == "No" and got[3]["oil_price"] == 31.0
    assert got[4]["state_hols_type"] == "Event,Holiday" and got[4]["transactions"] == 100
    clean = {r["id"]: r for r in enrich.clean_holiday_labels(wide).collect()}
    assert clean[1]["city_hols_type"] == "NotHoliday" and clean[1]["city_hols"] == "No"
    assert clean[1]["oil_price"] is None


def test_scope_collision_reports_state(spark):
    stores = spark.createDataFrame([(1, "Sol", "Sol", "A", 1)], STORES)
    hol = _holidays(spark, [(D(2016, 1, 2), "Holiday", "Local", "Sol", "city day", "False")])
    from retail_panel.operators import audit
    out = [(r["place_level"], r["place"]) for r in audit.scope_collisions(hol, stores).collect()]
    assert out == [("state", "Sol")]


def test_downcast_ladder(spark):
    df = spark.createDataFrame(
        [(-128, 0, -32768, -2147483648, 1.5, 1e39, Decimal("1.5"), None),
         (127, 128, 0, 0, 1.5, 1e39, Decimal("1.5"), None)],
        "a long, b long, c long, d long, x double, y double, z decimal(5,1), n long")
    plan = {r["column_name"]: r["chosen_type"] for r in profile.downcast_plan(df).collect()}
    assert plan == {"a": "TINYINT", "b": "SMALLINT", "c": "INT", "d": "BIGINT", "x": "FLOAT",
                    "y": "DOUBLE", "n": "BIGINT"}


def test_families_not_sold_complements(spark):
    train = spark.createDataFrame([
        (1, D(2016, 1, 1), 1, "A", Decimal("1.000"), 0),
        (2, D(2016, 1, 1), 1, "B", Decimal("0.000"), 0),
        (3, D(2016, 1, 1), 2, "A", Decimal("5.000"), 0)], TRAIN)
    out = {r["store_nbr"]: r["family_not_sold"] for r in explore.families_not_sold(train).collect()}
    assert out == {1: [], 2: ["B"]}


def test_grid_and_imputation(spark):
    daily = spark.createDataFrame(
        [(1, D(2016, 1, 1), 1.0, 1, 1), (1, D(2016, 1, 2), 2.0, 2, 2), (1, D(2016, 1, 4), 9.0, 9, 9)],
        "store_nbr long, date date, sales_sum double, onpromotion_sum long, transactions_sum long")
    grid = series.daily_grid(daily)
    filled = {r["date"]: r for r in series.impute_series(grid).collect()}
    assert len(filled) == 4 and filled[D(2016, 1, 3)]["is_filled"]
    assert filled[D(2016, 1, 3)]["sales_sum"] == 2.0 and filled[D(2016, 1, 3)]["onpromotion_sum"] == 4.0


def test_forecast_errors_known_answer(spark):
    days = [D(2016, 1, d) for d in range(1, 5)]
    grid = spark.createDataFrame([(1, d, float(a)) for d, a in zip(days, [0, 1, 3, 7])],
                                 "store_nbr long, date date, sales_sum double")
    fc = spark.createDataFrame([(1, 1, "m", d, i + 1, float(p)) for i, (d, p) in enumerate(zip(days, [0, 3, 1, 7]))],
                               "store_nbr long, fold int, model string, date date, h int, forecast double")
    row = forecast.forecast_errors(fc, grid).first()
    assert row["n"] == 4 and math.isclose(row["msle"], 0.240227, abs_tol=1e-6)
    assert math.isclose(row["rmsle"], 0.490129, abs_tol=1e-6)


def test_geocode_prefers_populous_and_keeps_unknown(spark):
    stores = spark.createDataFrame([(1, "Porto ", "S", "A", 1), (2, "Nowhere", "S", "A", 1)], STORES)
    places = spark.createDataFrame([
        (10, "porto", "XV", 1.0, 2.0, 100), (11, "PORTO", "XV", 3.0, 4.0, 5000),
        (12, "Porto", "XW", 5.0, 6.0, 90000)], PLACES)
    out = {r["city"]: r for r in geo.geocode_places(stores, places).collect()}
    assert out["Porto "]["place_id"] == 11 and out["Nowhere"]["lat"] is None


def test_member_filter_rejects_bad_levels(spark):
    from retail_panel.operators import hierarchy
    train = spark.createDataFrame([(1, D(2016, 1, 1), 1, "A", Decimal("1.000"), 0)], TRAIN)
    stores = spark.createDataFrame([(1, "Sol", "Luna", "A", 1)], STORES)
    for level, name in (("store", "1"), ("country", "X"), ("city", "Mars")):
        with pytest.raises(ValueError):
            hierarchy.member_sales_averages(train, stores, level, name)
    assert hierarchy.member_sales_averages(train, stores, "city", "Sol").count() == 1
    with pytest.raises(ValueError):
        hierarchy.hierarchy_sales(train, stores, ["store"])


def test_transactions_counted_once_per_store_day(spark):
    train = spark.createDataFrame([(i, D(2016, 1, 1), 1, f, Decimal("1.000"), 1)
                                   for i, f in enumerate("ABC")], TRAIN)
    tx = spark.createDataFrame([(D(2016, 1, 1), 1, 100)], STORE_TRANSACTIONS)
    row = series.store_daily_totals(train, tx).first()
    assert row["transactions_sum"] == 100 and row["sales_sum"] == 3.0 and row["onpromotion_sum"] == 3


def test_join_row_audit_counts_repeated_keys(spark):
    train = spark.createDataFrame([(1, D(2016, 1, 3), 1, "A", Decimal("1.000"), 0)], TRAIN)
    stores = spark.createDataFrame([(1, "Sol", "Luna", "A", 1)], STORES)
    hol = _holidays(spark, [(D(2016, 1, 3), "Holiday", "Regional", "Luna", "x", "False"),
                            (D(2016, 1, 3), "Event", "Regional", "Luna", "y", "False")])
    oil = spark.createDataFrame([(D(2016, 1, 3), 1.0), (D(2016, 1, 3), 1.0)], OIL_PRICES)
    tx = spark.createDataFrame([(D(2016, 1, 3), 1, 5)], STORE_TRANSACTIONS)
    audit_rows = {r["step"]: r["added_rows"] for r in enrich.join_row_audit(train, stores, hol, oil, tx).collect()}
    assert audit_rows == {"stores": 0, "city_holidays": 0, "state_holidays": 1, "national_holidays": 0,
                          "oil": 1, "transactions": 0}
    assert enrich.wide_table(train, stores, hol, oil, tx).count() == 1


def test_numbered_is_a_dense_sequence(spark):
    from retail_panel.functions.ranking import numbered
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"))
    out = numbered(df, [F.col("v").desc()], partitions=7).collect()
    by_num = sorted((r["row_num"], r["v"]) for r in out)
    assert [n for n, _ in by_num] == list(range(1, 5001))
    assert [v for _, v in by_num] == sorted((v for _, v in by_num), reverse=True)


def test_wide_table_store_day_plan_matches_broadcast_plan(spark, small_dir):
    from retail_panel.sources.tables import read_table
    t = {n: read_table(spark, small_dir, n) for n in
         ("train", "stores", "holidays_events", "oil_prices", "store_transactions")}
    args = (t["train"], t["stores"], t["holidays_events"], t["oil_prices"], t["store_transactions"])
    direct = enrich.wide_table(*args)
    # A bound of one row forces the store-day lookup plan.
    via_store_days = enrich.wide_table(*args, broadcast_rows=1)
    assert via_store_days.count() == direct.count()
    assert via_store_days.exceptAll(direct).count() == 0 and direct.exceptAll(via_store_days).count() == 0


def test_numeric_downcast_writes_narrow_types(spark, small_dir):
    from retail_panel.plans import reports
    from retail_panel.plans.output import current_version, source_tag, table_dir
    plan = {r["column_name"]: r["chosen_type"] for r in reports.numeric_downcast(spark, small_dir).collect()}
    written = current_version(spark, table_dir(spark, f"clean_wide_table_narrow/{source_tag(small_dir)}"))
    types = dict(written.dtypes)
    names = {"TINYINT": "tinyint", "SMALLINT": "smallint", "INT": "int", "BIGINT": "bigint",
             "FLOAT": "float", "DOUBLE": "double"}
    assert plan and all(types[c] == names[t] for c, t in plan.items())
    assert written.count() == spark.read.parquet(f"{small_dir}/train.parquet").count()

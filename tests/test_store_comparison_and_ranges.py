"""Level periods, comparable stores, unmatched references and forecast ranges, on rows
made up here and on the test tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from retail_panel.operators import comparable, level_periods, ranges, references
from retail_panel.sources.tables import (FORECAST_REQUESTS, HOLIDAYS_EVENTS, STORE_TRANSACTIONS, STORES, TRAIN, Tables)

D = dt.date
DAY = dt.timedelta(days=1)


def every_split(n, shortest):
    """All ways to cut ``n`` weeks into periods of at least ``shortest``."""
    if n >= shortest:
        yield [n]
    for first in range(shortest, n - shortest + 1):
        for rest in every_split(n - first, shortest):
            yield [first, *rest]


def cheapest_split(values):
    n = len(values)
    if n < 8:
        return [n]
    price = 3 * np.mean(np.diff(values) ** 2) / 2 * math.log(n)

    def cost(split):
        ends = np.cumsum(split)
        return sum(((values[e - k:e] - values[e - k:e].mean()) ** 2).sum() + price for e, k in zip(ends, split))
    return min(every_split(n, 4), key=lambda split: (round(cost(split), 9), len(split), split))


@pytest.mark.parametrize("seed", range(40))
def test_periods_have_the_lowest_cost(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(1, 22))
    values = np.repeat(rng.integers(0, 6, n), rng.integers(1, 8, n))[:n] + rng.choice([0, 0.3]) * rng.normal(size=n)
    assert level_periods.period_lengths(values) == cheapest_split(values)


def test_level_periods_of_sales(spark):
    # Twelve weeks at 10 and twelve at 100, the last day being a Tuesday; a short series; a week of returns only.
    last = D(2017, 8, 15)
    rows = [(i, last - i * DAY, 1, "A", Decimal(100 if i < 84 else 10), 0) for i in range(168)]
    rows += [(1000 + i, last - i * 7 * DAY, 2, "A", Decimal(-5), 0) for i in (0, 3)]
    rows += [(2000, last, 3, "A", None, 0)]
    found = sorted(map(tuple, level_periods.sales_level_periods(spark.createDataFrame(rows, TRAIN)).collect()))
    assert [r[:6] for r in found] == [
        (1, "A", 1, last - 167 * DAY, last - 84 * DAY, 12), (1, "A", 2, last - 83 * DAY, last, 12),
        (2, "A", 1, last - 27 * DAY, last, 2)]
    assert np.allclose([r[6] for r in found], [math.log(11), math.log(101), 0])
    assert level_periods.sales_level_periods(spark.createDataFrame([], TRAIN)).count() == 0


def test_comparable_stores_in_blocks(spark):
    rng = np.random.default_rng(5)
    common = rng.normal(size=420)
    rows = []
    for store in range(1, 31):
        sales = 1000 + 50 * store * (common + rng.normal(size=420) * store / 10)
        rows += [(store, D(2016, 1, 1) + int(i) * DAY, float(sales[i])) for i in range(420) if rng.random() < 0.97]
    rows += [(40, day, value * 3) for store, day, value in rows if store == 1]  # moves exactly like store 1
    rows += [(50, D(2016, 1, 1) + i * DAY, 7.0 if i < 400 else 9e6) for i in range(420)]  # steady but for its last days
    rows += [(60, D(2016, 1, 1) + i * DAY, float(i % 5)) for i in range(364)]  # too few days
    rows += [(70, D(2016, 1, 1) + i * DAY, 0.0) for i in range(420)]  # never sells
    rows += [(80, D(2016, 1, 1) + i * DAY, float(i % 7) if i < 390 else None) for i in range(420)]
    daily = spark.createDataFrame(rows, "store_nbr long, date date, sales_sum double")
    days = {}
    for store, day, value in rows:
        if value is not None:
            days.setdefault(store, {})[day] = value
    want = {}
    for a in days:
        for b in days:
            both = np.array([(days[a][d], days[b][d]) for d in days[a].keys() & days[b].keys()]).T
            if a != b and both.shape[1] >= 365 and np.ptp(both, axis=1).all():
                want.setdefault(a, []).append((b, both.shape[1], np.corrcoef(both)[0, 1]))
    for matches in want.values():
        matches.sort(key=lambda m: (-round(m[2], 6), m[0]))
    for block_stores in (7, 500):
        found = {}
        for r in comparable.comparable_stores(daily, block_stores=block_stores).orderBy("store_nbr", "rank").collect():
            found.setdefault(r.store_nbr, []).append((r.similar_store, r.shared_days, r.correlation))
            assert r.rank == len(found[r.store_nbr])
        assert found.keys() == want.keys()
        for store, matches in found.items():
            assert [m[:2] for m in matches] == [m[:2] for m in want[store][:10]]
            assert np.allclose([m[2] for m in matches], [m[2] for m in want[store][:10]], atol=1e-6)
    assert found[1][0][0] == 40 and not {60, 70} & found.keys()
    assert comparable.comparable_stores(daily.limit(0)).count() == 0


def test_unmatched_references_and_suggestions(spark):
    day = D(2017, 1, 1)
    train = spark.createDataFrame([(1, day, 1, "Décor", None, 0), (2, day, 9, "Milk", None, 0), (2, day, 9, "Milk", None, 0),
                                   (3, day + DAY, 9, "MILK", None, 0)], TRAIN)
    stores = spark.createDataFrame([(1, "Ibarra", "Los Ríos", "A", 1), (2, None, None, "A", 1)], STORES)
    tickets = spark.createDataFrame([(day, 1, 5), (day, 8, None)], STORE_TRANSACTIONS)
    requests = spark.createDataFrame([(1, day, 1, "DECOR ", 0), (2, day, 2, "milk", 0), (3, day, 7, "Décor", 0)], FORECAST_REQUESTS)
    holidays = spark.createDataFrame([(day, "Holiday", "Local", " ibarra", "x", "False"), (day, "Holiday", "Local", "Los Ríos", "x", "False"),
                                      (day, "Holiday", "Regional", "Los Ríos", "x", "False"),
                                      (day, "Holiday", "National", "Nowhere", "x", "False")], HOLIDAYS_EVENTS)
    found = references.unmatched_references(train, stores, tickets, requests, holidays).collect()
    assert sorted(map(tuple, found)) == [
        ("forecast_requests.family", "DECOR ", 1, day, day, "Décor"),
        ("forecast_requests.family", "milk", 1, day, day, None),
        ("forecast_requests.store_nbr", "7", 1, day, day, None),
        ("holidays_events.city", " ibarra", 1, day, day, "Ibarra"),
        ("holidays_events.city", "Los Ríos", 1, day, day, None),
        ("holidays_events.state", "Los Ríos", 1, day, day, "Los Ríos"),
        ("store_transactions.store_nbr", "8", 1, day, day, None),
        ("train.store_nbr", "9", 3, day, day + DAY, None)]


def test_ranges_hold_back_days_and_ignore_later_sales(spark, medium_dir):
    train = Tables(spark, medium_dir).train
    first = D(2017, 7, 1)
    requests = train.filter(F.col("date") >= first).dropDuplicates(["id"]).select("id", "date", "store_nbr", "family", "onpromotion")
    found = ranges.sales_forecast_ranges(train, requests)
    rows = {r.id: tuple(r)[1:] for r in found.collect()}
    assert len(rows) == requests.count()
    assert all(0 <= low <= mid <= high < math.inf for low, mid, high in rows.values())
    without = ranges.sales_forecast_ranges(train.filter(F.col("date") < first), requests)
    assert {r.id: tuple(r)[1:] for r in without.collect()} == rows
    actual = {r.id: float(r.sales) for r in train.filter((F.col("date") >= first) & F.col("sales").isNotNull()).collect()}
    for place, share in enumerate(ranges.RANGE.values()):
        below = np.mean([value <= rows[i][place] for i, value in actual.items()])
        assert abs(below - share) < 0.1, (share, below)


def test_ranges_without_history(spark):
    day = D(2017, 1, 1)
    train = spark.createDataFrame([(i, day - i * DAY, 1, "A", Decimal(20), 0) for i in range(1, 30)]
                                  + [(99, day, 1, "A", Decimal(9999), 0)], TRAIN)
    requests = spark.createDataFrame([(1, day, 1, "A", 0), (2, day, 2, "A", None), (3, day, 2, "B", 3)], FORECAST_REQUESTS)
    found = {r.id: r for r in ranges.sales_forecast_ranges(train, requests).collect()}
    assert [round(found[i].sales_mid) for i in (1, 2, 3)] == [20, 20, 20]
    nothing = ranges.sales_forecast_ranges(train.limit(0), requests).collect()
    assert sorted(map(tuple, nothing)) == [(i, 0.0, 0.0, 0.0) for i in (1, 2, 3)]
    assert ranges.sales_forecast_ranges(train, requests.limit(0)).count() == 0

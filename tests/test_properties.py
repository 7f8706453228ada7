"""Properties over generated sales lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from retail_panel.operators import enrich, hierarchy
from retail_panel.sources.tables import HOLIDAYS_EVENTS, OIL_PRICES, STORE_TRANSACTIONS, STORES, TRAIN

START = dt.date(2016, 1, 1)
line = st.tuples(st.integers(1, 40), st.integers(0, 20), st.integers(1, 4), st.sampled_from("ABC"),
                 st.one_of(st.none(), st.integers(-5, 500)), st.one_of(st.none(), st.integers(0, 3)))
holiday = st.tuples(st.integers(0, 20), st.sampled_from(["Holiday", "Event", "Transfer", "Work Day", None]),
                    st.sampled_from(["Local", "Regional", "National"]),
                    st.sampled_from(["Sol", "Luna", "Mar", "Land"]), st.sampled_from(["True", "False", None]))
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _frames(spark, lines, hols):
    train = spark.createDataFrame(
        [(i, START + dt.timedelta(days=d), s, f, None if v is None else Decimal(v), p)
         for i, d, s, f, v, p in lines], TRAIN)
    stores = spark.createDataFrame([(1, "Sol", "Luna", "A", 1), (2, "Mar", "Luna", "B", 2),
                                    (3, "Luna", "Sol", "C", 3)], STORES)  # store 4 is unlisted
    hol = spark.createDataFrame([(START + dt.timedelta(days=d), t, loc, name, "made up", tr)
                                 for d, t, loc, name, tr in hols], HOLIDAYS_EVENTS)
    oil = spark.createDataFrame([(START + dt.timedelta(days=d), 1.0 * d) for d in range(0, 21, 2)] * 2, OIL_PRICES)
    tx = spark.createDataFrame([(START + dt.timedelta(days=d), s, d * s) for d in range(21) for s in (1, 2, 4)] * 2,
                               STORE_TRANSACTIONS)
    return train, stores, hol, oil, tx


@SETTINGS
@given(st.lists(line, min_size=1, max_size=30), st.lists(holiday, max_size=12))
def test_enrichment_keeps_every_line_once(spark, lines, hols):
    train, stores, hol, oil, tx = _frames(spark, lines, hols)
    wide = enrich.wide_table(train, stores, hol, oil, tx)
    assert wide.count() == len(lines)
    assert sorted(r["id"] for r in wide.select("id").collect()) == sorted(x[0] for x in lines)


@SETTINGS
@given(st.lists(line, min_size=1, max_size=30))
def test_level_totals_agree(spark, lines):
    train, stores, *_ = _frames(spark, lines, [])
    rows = hierarchy.hierarchy_sales(train, stores).collect()
    totals = {}
    for r in rows:
        key = (r["level"], r["date"])
        if r["sales"] is not None:
            totals[key] = totals.get(key, 0) + r["sales"]
    listed = {}
    for _, d, s, _, v, _ in lines:
        if s in (1, 2, 3) and v is not None:
            day = START + dt.timedelta(days=d)
            listed[day] = listed.get(day, 0) + v
    for day, v in listed.items():
        assert totals.get(("city", day)) == v and totals.get(("state", day)) == v
    for day in {START + dt.timedelta(days=x[1]) for x in lines if x[4] is not None}:
        want = sum(x[4] for x in lines if x[4] is not None and START + dt.timedelta(days=x[1]) == day)
        assert totals[("country", day)] == want

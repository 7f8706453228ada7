"""What large tables move between tasks and hold in them, read from the plans."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from retail_panel.operators import audit, enrich, level_periods
from retail_panel.sources import merge
from retail_panel.sources.tables import TRAIN, Tables


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_merge_deals_lines_before_it_compares_them(spark, small_dir):
    plan = physical_plan(merge._winners(Tables(spark, small_dir).train))
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange"):]


def counted_lines(spark):
    """Made-up sales lines, the last one without a sales figure, and a counter of the lines read."""
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(len(batch))
            yield batch

    rows = [(i, dt.date(2017, 1 + i % 2, 2), 1, "BOOKS", Decimal(i) if i < 40 else None, 0) for i in range(1, 41)]
    return spark.createDataFrame(rows, TRAIN).coalesce(1).mapInPandas(counted, TRAIN), reads


def test_merge_reads_new_lines_twice(spark, tmp_path):
    """Once for the range of their ids, and once to merge them."""
    lines, reads = counted_lines(spark)
    merged = merge.merge_in_batches(spark, lines, str(tmp_path), n_batches=1)
    assert reads.value == 80
    assert sorted(row.id for row in merged.collect()) == [38, 39]
    assert [mark["n_lines"] for mark in merge._progress(spark, str(tmp_path))] == [40]
    merge.merge_in_batches(spark, lines, str(tmp_path), n_batches=1)
    assert reads.value == 120 and merge.committed_batches(spark, str(tmp_path)) == {0}


def test_level_periods_read_the_history_once(spark):
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        reads.add(1)
        yield from batches

    line = spark.createDataFrame([(1, "BOOKS", dt.date(2017, 1, 2), 3.0)], "store_nbr long, family string, date date, sales double")
    history = line.coalesce(1).mapInPandas(counted, line.schema)
    rows = level_periods.sales_level_periods(history, dt.date(2017, 1, 2)).collect()
    assert len(rows) == 1 and reads.value == 1


def test_weeks_of_merged_series_need_no_further_shuffle(spark, small_dir):
    history = merge._winners(Tables(spark, small_dir).train)
    assert physical_plan(level_periods.sales_level_periods(history, dt.date(2017, 8, 15))).count("Exchange") == 1


def test_each_series_is_split_into_periods_once(spark, small_dir):
    plan = physical_plan(level_periods.sales_level_periods(Tables(spark, small_dir).train, dt.date(2017, 8, 15)))
    assert plan.count("ArrowEvalPython") == 1


def test_lines_are_short_when_they_are_shuffled_for_transactions(spark, small_dir):
    t = Tables(spark, small_dir)
    wide = enrich.wide_table(t.train, t.stores, t.holidays_events, t.oil_prices, t.store_transactions, broadcast_rows=100, streaming=True)
    joins = [line for line in wide._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join LeftOuter" in line]
    assert "date#" in joins[-1] and "store_nbr#" in joins[-1]


def test_table_shapes_hold_no_split_in_memory(spark, small_dir):
    plan = physical_plan(audit.table_shapes({"train": Tables(spark, small_dir).train}))
    assert "Aggregate" not in plan[plan.rindex("Exchange"):]

"""Physical plans: pushdown, pruning, and no row-at-a-time Python."""

from __future__ import annotations

import pytest

from retail_panel.plans import enrichment, forecasting, reports


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def _train_scans(plan: str) -> list[str]:
    blocks = plan.split("\n\n")
    return [b for b in blocks if "Scan parquet" in b and "train.parquet" in b]


JOBS = [
    enrichment.wide_table, enrichment.hierarchy_sales_averages, reports.store_family_trailing_averages,
    reports.seasonal_box_stats, reports.store_activity, reports.baseline_forecasts,
    forecasting.statistical_forecasts, forecasting.series_diagnostics, reports.families_not_sold,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_row_at_a_time_python(spark, small_dir, capsys, job):
    plan = _plan(job(spark, small_dir), capsys)
    assert "BatchEvalPython" not in plan


def test_sales_scans_read_only_needed_columns(spark, small_dir, capsys):
    plan = _plan(enrichment.hierarchy_sales_averages(spark, small_dir), capsys)
    scans = _train_scans(plan)
    assert scans
    for scan in scans:
        schema = scan.split("ReadSchema: ", 1)[1].splitlines()[0]
        assert "family" not in schema and "onpromotion" not in schema and "id:" not in schema


def test_slices_push_filters_into_the_scan(spark, small_dir, capsys):
    plan = _plan(reports.store_slice(spark, small_dir, 1), capsys)
    assert "EqualTo(store_nbr,1)" in plan
    plan = _plan(reports.year_slice(spark, small_dir, 2016), capsys)
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line and "date" in line]
    assert any("GreaterThanOrEqual(date,2016-01-01)" in line and "LessThan(date,2017-01-01)" in line
               for line in pushed)


def test_enrichment_lookups_are_broadcast_when_small(spark, small_dir, capsys):
    plan = _plan(enrichment.wide_table(spark, small_dir), capsys)
    assert plan.count("BroadcastHashJoin") >= 6
    assert "SortMergeJoin" not in plan

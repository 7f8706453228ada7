"""Each job with reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from retail_panel import sql_reference
from retail_panel.plans import enrichment, forecasting, loading, reports, streams
from tests.compare import assert_same_rows, duck_rows, spark_rows

JOBS = {
    "wide_table": enrichment.wide_table,
    "clean_wide_table": enrichment.clean_wide_table,
    "join_row_audit": enrichment.join_row_audit,
    "hierarchy_sales_averages": enrichment.hierarchy_sales_averages,
    "member_sales_averages": enrichment.member_sales_averages,
    "train_ingest": loading.train_ingest,
    "dimension_ingest": loading.dimension_ingest,
    "train_restatement_merge": loading.train_restatement_merge,
    "sales_revision_history": loading.sales_revision_history,
    "forecast_features": forecasting.forecast_features,
    "series_autocorrelation": forecasting.series_autocorrelation,
    "submission_backtest": forecasting.submission_backtest,
    "streaming_wide_table": streams.streaming_wide_table,
    "streaming_store_daily_totals": streams.streaming_store_daily_totals,
    "streaming_city_sales": streams.streaming_city_sales,
    "streaming_train_quarantine": streams.streaming_train_quarantine,
    **{name: getattr(reports, name) for name in [
        "observed_holidays", "city_holiday_labels", "state_holiday_labels", "national_holiday_labels",
        "ranked_duplicates", "holiday_day_counts", "holiday_reconciliation", "scope_collisions",
        "city_timeline", "store_observations", "state_footprint", "city_footprint", "distinct_members",
        "families_sold", "families_not_sold", "family_counts", "store_family_totals", "value_counts",
        "promotion_lift",
        "calendar_parts", "store_slice", "geocode_places", "table_shapes", "null_counts",
        "duplicate_keys", "constraint_violations", "column_profile", "correlation_profile",
        "oil_sales_correlation", "numeric_downcast", "store_daily_totals", "year_slice", "daily_grid",
        "impute_series", "backtest_folds", "seasonal_box_stats", "treat_outliers", "store_activity",
        "store_family_trailing_averages", "baseline_forecasts", "forecast_errors",
        "baseline_leaderboard", "store_closures", "seasonal_decomposition", "comparable_stores",
        "unmatched_references"]},
}

#: Columns left out of the comparison, per job (none at present).
TIED_ORDER: dict[str, list[str]] = {}


@pytest.mark.parametrize("name", sorted(sql_reference.available()))
def test_matches_reference_sql(name, spark, small_dir, duck_small):
    df = JOBS[name](spark, small_dir)
    sql = sql_reference.sql_for(name)
    got, want = spark_rows(df), duck_rows(duck_small, sql)
    if name in TIED_ORDER:
        drop = [df.columns.index(c) for c in TIED_ORDER[name]]
        got = [tuple(v for i, v in enumerate(r) if i not in drop) for r in got]
        want = [tuple(v for i, v in enumerate(r) if i not in drop) for r in want]
    assert_same_rows(got, want, rel=1e-7, columns=df.columns)


@pytest.mark.parametrize("name", sorted(sql_reference.available()))
def test_matches_reference_sql_on_odd_rows(name, spark, odd_dir, duck_odd):
    df = JOBS[name](spark, odd_dir)
    got, want = spark_rows(df), duck_rows(duck_odd, sql_reference.sql_for(name))
    if name in TIED_ORDER:
        drop = [df.columns.index(c) for c in TIED_ORDER[name]]
        got = [tuple(v for i, v in enumerate(r) if i not in drop) for r in got]
        want = [tuple(v for i, v in enumerate(r) if i not in drop) for r in want]
    assert_same_rows(got, want, rel=1e-7, columns=df.columns)

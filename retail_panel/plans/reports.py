"""Jobs for the holiday calendar, exploration, audits, profiles and the
daily store series.  Each reads its inputs from ``data_dir``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from retail_panel.operators import (approx, audit, explore, forecast, geo, hierarchy, profile,
                                    series)
from retail_panel.operators import holidays as hol
from retail_panel.operators.enrich import WIDE_COLUMNS
from retail_panel.plans.enrichment import build_wide_table, clean_wide_table as _clean_wide
from retail_panel.plans.output import materialize, save_version, source_tag, table_dir
from retail_panel.session import ship_package
from retail_panel.sources.tables import TABLE_NAMES, Tables

# --- holiday calendar -------------------------------------------------------


def observed_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return hol.observed_holidays(Tables(spark, data_dir).holidays_events)


def city_holiday_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return hol.city_holiday_labels(Tables(spark, data_dir).holidays_events)


def state_holiday_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return hol.state_holiday_labels(Tables(spark, data_dir).holidays_events)


def national_holiday_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return hol.national_holiday_labels(Tables(spark, data_dir).holidays_events)


def ranked_duplicates(spark: SparkSession, data_dir: str,
                      dates: list[dt.date] | None = None) -> DataFrame:
    return hol.ranked_duplicates(Tables(spark, data_dir).holidays_events, dates)


def holiday_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hol.holiday_day_counts(Tables(spark, data_dir).holidays_events)


def holiday_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return audit.holiday_reconciliation(t.train, t.stores, t.holidays_events)


def scope_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return audit.scope_collisions(t.holidays_events, t.stores)


# --- exploration ------------------------------------------------------------


def city_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return explore.city_timeline(t.train, t.stores)


def store_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return explore.store_observations(t.train, t.stores)


def state_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.state_footprint(Tables(spark, data_dir).stores)


def city_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.city_footprint(Tables(spark, data_dir).stores)


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return explore.distinct_members(t.train, t.stores)


def families_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.families_sold(Tables(spark, data_dir).train)


def families_not_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.families_not_sold(Tables(spark, data_dir).train)


def family_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.family_counts(Tables(spark, data_dir).train)


def store_family_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.store_family_totals(Tables(spark, data_dir).train)


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.promotion_lift(Tables(spark, data_dir).train)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.value_counts(Tables(spark, data_dir).train, "store_nbr")


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.calendar_parts(Tables(spark, data_dir).train)


def store_slice(spark: SparkSession, data_dir: str, store_nbr: int = 1) -> DataFrame:
    return explore.store_slice(Tables(spark, data_dir).train, store_nbr)


def geocode_places(spark: SparkSession, data_dir: str, country_code: str = geo.DEFAULT_COUNTRY) -> DataFrame:
    t = Tables(spark, data_dir)
    return geo.geocode_places(t.stores, t.places, country_code)


def approx_family_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return approx.approx_family_counts(t.train, t.stores)


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_sales_quantiles(Tables(spark, data_dir).train)


# --- audits and profiles ----------------------------------------------------


def _all_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    t = Tables(spark, data_dir)
    return {name: t.get(name) for name in TABLE_NAMES}


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.table_shapes(_all_tables(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.null_counts(_all_tables(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return audit.duplicate_keys(audit.sales_duplicate_checks(
        t.train, t.store_transactions, t.oil_prices, t.holidays_events))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.constraint_violations(Tables(spark, data_dir).train)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return profile.column_profile({"train": t.train, "store_transactions": t.store_transactions})


def correlation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    wide = build_wide_table(spark, data_dir)
    return profile.correlation_profile(wide, ["sales", "onpromotion", "oil_price", "transactions"])


def oil_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return profile.oil_sales_correlation(hierarchy.sales_by_place_day(t.train, t.stores), t.oil_prices)


def numeric_downcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose narrow types for the cleaned enriched table and write it so.

    The type choice depends on the data, so one aggregate runs first; its
    single row drives the casts of the written table.
    """
    clean = _clean_wide(spark, data_dir)
    plan = profile.downcast_plan(clean)
    chosen = [(r["column_name"], r["chosen_type"]) for r in plan.collect()]
    narrow = profile.apply_downcast(clean, chosen).select(*WIDE_COLUMNS)
    save_version(narrow, table_dir(spark, f"clean_wide_table_narrow/{source_tag(data_dir)}"))
    return plan


# --- daily store series -----------------------------------------------------


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return series.store_daily_totals(t.train, t.store_transactions)


def store_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _daily(spark, data_dir)


def year_slice(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    return series.year_slice(_daily(spark, data_dir), year)


def daily_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.daily_grid(_daily(spark, data_dir))


def impute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.impute_series(series.daily_grid(_daily(spark, data_dir)))


def backtest_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.backtest_folds(series.daily_grid(_daily(spark, data_dir)))


def seasonal_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.seasonal_box_stats(_daily(spark, data_dir))


def approx_seasonal_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.seasonal_box_stats(_daily(spark, data_dir), approximate=True)


def unmatched_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store numbers, families and holiday places that the table they refer to lacks."""
    from retail_panel.operators import references
    ship_package(spark)
    t = Tables(spark, data_dir)
    return references.unmatched_references(t.train, t.stores, t.store_transactions, t.forecast_requests, t.holidays_events)


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lift per store and holiday scope against nearby same weekdays."""
    from retail_panel.operators.holiday_effect import holiday_effect as effect
    t = Tables(spark, data_dir)
    return effect(_daily(spark, data_dir), t.stores, t.holidays_events)


def treat_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.treat_outliers(_daily(spark, data_dir))


def store_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return series.store_activity(t.store_transactions, t.stores, t.holidays_events)


def store_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which stores were closed, and closed days that have sales all the same."""
    from retail_panel.operators import closures
    t = Tables(spark, data_dir)
    return closures.store_closures(t.store_transactions, t.train, t.stores, t.holidays_events)


def comparable_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each store, the ten stores whose daily sales move most alike."""
    from retail_panel.operators import comparable
    ship_package(spark)
    return comparable.comparable_stores(_daily(spark, data_dir))


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, month effect, weekday effect and remainder of outlier-treated daily sales."""
    from retail_panel.operators import seasonal
    return seasonal.seasonal_decomposition(treat_outliers(spark, data_dir))


def store_family_trailing_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    from retail_panel.operators.rolling import with_trailing_means
    from pyspark.sql import functions as F
    train = Tables(spark, data_dir).train
    daily = train.groupBy("store_nbr", "family", "date").agg(
        F.sum("sales").cast("decimal(20,3)").alias("sales"))
    return with_trailing_means(daily, ["store_nbr", "family"])


# --- backtests --------------------------------------------------------------


def _grid_and_folds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The daily grid, written once, and the folds; all later steps read the grid, not the sales lines."""
    grid = materialize(series.daily_grid(_daily(spark, data_dir)), "grid")
    return grid, series.backtest_folds(grid)


def baseline_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    grid, folds = _grid_and_folds(spark, data_dir)
    return forecast.baseline_forecasts(grid, folds)


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    grid, folds = _grid_and_folds(spark, data_dir)
    return forecast.forecast_errors(forecast.baseline_forecasts(grid, folds), grid)


def baseline_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    errors = forecast_errors(spark, data_dir)
    return forecast.leaderboard(errors).select("store_nbr", "model", "folds", "mean_rmsle", "rank", "is_best")

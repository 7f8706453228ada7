"""Data-quality audits: table shapes, null counts, key uniqueness, declared
constraints, and checks that holidays reach the sales lines they should.

Each audit is one aggregate per table (or per check) and returns a small
report DataFrame; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_panel.functions.sizing import bounded_broadcast
from retail_panel.operators import holidays as hol


def _union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, columns, distinct rows and exact repeats of each table.

    ``distinct`` treats two nulls in a column as equal, as required.
    """
    parts = []
    for name, df in tables.items():
        # One shuffle: group by every column (nulls group together), then the
        # group sizes give the row count and the groups the distinct rows.
        # Nearly all rows differ, so counting them before the shuffle would
        # only hold a whole split in memory.
        groups = df.repartition(*df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct_rows")).select(
            F.lit(name).alias("table_name"), "n_rows",
            F.lit(len(df.columns)).cast("int").alias("n_columns"), "n_distinct_rows",
            (F.col("n_rows") - F.col("n_distinct_rows")).alias("repeated_rows")))
    return _union_all(parts)


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Type, null count and non-null count of every column of every table.

    One aggregate per table counts the nulls of all its columns at once; a
    NaN double is a value, not a null.
    """
    parts = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("_n"),
                        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}")
                          for i, c in enumerate(df.columns)])
        stack = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("data_type"),
                     F.col(f"_null_{i}").alias("null_count"))
            for i, (c, t) in enumerate(df.dtypes)]))
        parts.append(counts.select("_n", stack.alias("s")).select(
            F.lit(name).alias("table_name"), "s.column_name", "s.data_type",
            F.col("s.null_count").cast("bigint").alias("null_count"),
            (F.col("_n") - F.col("s.null_count")).cast("bigint").alias("non_null_count")))
    return _union_all(parts)


def _key_text(df: DataFrame, keys: Sequence[str]):
    fields = []
    for k in keys:
        dtype = df.schema[k].dataType
        if isinstance(dtype, T.DateType):
            fields.append(F.date_format(F.col(k), "yyyy-MM-dd"))
        else:
            fields.append(F.col(k).cast("string"))
    return F.concat_ws("|", *fields)


def duplicate_keys(checks: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Key values occurring in more than one row, per named check.

    ``checks`` maps a check name to ``(rows, key columns)``.  Rows with a
    null key column are left out.  ``key_value`` joins the key's values by
    ``|``, dates as ``yyyy-mm-dd``.
    """
    parts = []
    for name, (df, keys) in checks.items():
        not_null = F.lit(True)
        for k in keys:
            not_null = not_null & F.col(k).isNotNull()
        dup = (df.filter(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
               .filter(F.col("n") > 1))
        parts.append(dup.select(F.lit(name).alias("check_name"),
                                _key_text(dup, keys).alias("key_value"), "n"))
    return _union_all(parts)


def sales_duplicate_checks(train: DataFrame, transactions: DataFrame, oil: DataFrame,
                           holidays: DataFrame) -> dict[str, tuple[DataFrame, list[str]]]:
    """The keys that should be unique in the sales inputs."""
    return {
        "train_id": (train, ["id"]),
        "train_series_day": (train, ["date", "store_nbr", "family"]),
        "transactions_store_day": (transactions, ["date", "store_nbr"]),
        "oil_date": (oil, ["date"]),
        "national_date": (hol.observed_holidays(holidays, locale=hol.NATIONAL), ["date"]),
    }


def constraint_violations(train: DataFrame) -> DataFrame:
    """Rows breaking each declared not-null constraint, and rows whose id
    occurs more than once (the primary key), zero counts included."""
    nulls = train.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in train.columns])
    not_null = nulls.select(F.explode(F.array(*[
        F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("column_name"),
                 F.col(c).alias("violations")) for c in train.columns])).alias("s")).select("s.*")
    repeated = (train.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
                .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint")
                     .alias("violations"))
                .select(F.lit("primary_key").alias("rule"), F.lit("id").alias("column_name"),
                        "violations"))
    return not_null.unionByName(repeated)


def _store_days(train: DataFrame, stores: DataFrame) -> DataFrame:
    """Distinct (date, city, state) of the sales lines; aggregate first, so
    the store join runs on store-days, not on lines."""
    days = train.select("date", "store_nbr").distinct()
    return (days.join(bounded_broadcast(stores.select("store_nbr", "city", "state")), "store_nbr", "left")
            .select("date", "city", "state"))


def holiday_reconciliation(train: DataFrame, stores: DataFrame, holidays: DataFrame,
                           start=hol.SALES_START, end=hol.SALES_END) -> DataFrame:
    """Per scope and place: observed holiday dates, dates flagged on sales
    lines, and the difference (holidays without any matching sales line)."""
    obs = hol.observed_holidays(holidays, start, end)
    cal = (obs.select(F.col("locale").alias("scope"),
                      F.when(F.col("locale") == hol.NATIONAL, F.lit(None).cast("string"))
                       .otherwise(F.col("locale_name")).alias("place"), "date")
           .filter(F.col("scope").isin(hol.LOCAL, hol.REGIONAL, hol.NATIONAL))
           .distinct())
    days = _store_days(train, stores)
    cal_small = bounded_broadcast(cal)
    flagged_local = (days.select("date", F.col("city").alias("place")).distinct()
                     .join(cal_small.filter(F.col("scope") == hol.LOCAL), ["date", "place"]))
    flagged_regional = (days.select("date", F.col("state").alias("place")).distinct()
                        .join(cal_small.filter(F.col("scope") == hol.REGIONAL), ["date", "place"]))
    flagged_national = (days.select("date").distinct()
                        .join(cal_small.filter(F.col("scope") == hol.NATIONAL), ["date"]))
    flagged = (flagged_local.select("scope", "place", "date")
               .unionByName(flagged_regional.select("scope", "place", "date"))
               .unionByName(flagged_national.select("scope", "place", "date"))
               .groupBy("scope", "place").agg(F.count_distinct("date").alias("flagged_days")))
    calendar = cal.groupBy("scope", "place").agg(F.count(F.lit(1)).alias("calendar_days"))
    # The national row has a null place, so the key match is null-safe.
    on = (calendar["scope"] == flagged["scope"]) & calendar["place"].eqNullSafe(flagged["place"])
    return (calendar.join(flagged, on, "left")
            .select(calendar["scope"], calendar["place"], "calendar_days",
                    F.coalesce("flagged_days", F.lit(0)).cast("bigint").alias("flagged_days"))
            .withColumn("unmatched_days", F.col("calendar_days") - F.col("flagged_days")))


def scope_collisions(holidays: DataFrame, stores: DataFrame,
                     start=hol.SALES_START, end=hol.SALES_END) -> DataFrame:
    """Place-days that name-only matching would wrongly flag: a local holiday
    named like a state without a regional holiday for that state that day
    (``place_level='state'``), and the reverse for cities."""
    obs = hol.observed_holidays(holidays, start, end).select("date", "locale", "locale_name")
    local = obs.filter(F.col("locale") == hol.LOCAL).select("date", F.col("locale_name").alias("place"))
    regional = obs.filter(F.col("locale") == hol.REGIONAL).select("date", F.col("locale_name").alias("place"))
    states = stores.select(F.col("state").alias("place")).distinct()
    cities = stores.select(F.col("city").alias("place")).distinct()
    as_state = (local.join(bounded_broadcast(states), "place", "left_semi")
                .join(regional, ["date", "place"], "left_anti")
                .select("date", F.lit("state").alias("place_level"), "place"))
    as_city = (regional.join(bounded_broadcast(cities), "place", "left_semi")
               .join(local, ["date", "place"], "left_anti")
               .select("date", F.lit("city").alias("place_level"), "place"))
    return as_state.unionByName(as_city).distinct()

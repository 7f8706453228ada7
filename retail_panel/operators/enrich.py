"""The enriched sales table: every sales line with its store, scoped holiday
labels, oil price and store-day transaction count.

Every lookup side is first reduced to one row per join key (holiday labels
per place-day, the largest oil price per date, the largest transaction count
per store-day), so the left joins can never add a sales line.  The holiday
and oil sides are of fixed size and go out as size-checked broadcasts; the
store list and the transaction counts grow with the number of stores, so
they are broadcast only while a bounded count shows they are small, and
are otherwise shuffle-joined on their keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_panel.functions.sizing import (DEFAULT_BROADCAST_ROWS, bounded_broadcast, broadcast_when,
                                          has_at_most)
from retail_panel.operators import holidays as hol

#: Column order of the enriched table.
WIDE_COLUMNS = [
    "id", "date", "store_nbr", "family", "sales", "onpromotion", "city", "state",
    "city_hols_type", "city_hols", "state_hols_type", "state_hols",
    "nation_hols_type", "nation_hols", "oil_price", "type", "cluster", "transactions",
]

HOLIDAY_TYPE_COLUMNS = ["city_hols_type", "state_hols_type", "nation_hols_type"]
NOT_HOLIDAY = "NotHoliday"


def store_lookup(stores: DataFrame) -> DataFrame:
    return stores.select("store_nbr", "city", "state", "type", "cluster")


def oil_by_date(oil: DataFrame) -> DataFrame:
    """Largest non-null price per trading date (repeated dates collapse)."""
    return oil.groupBy("date").agg(F.max("dcoilwtico").alias("oil_price"))


def transactions_by_store_day(transactions: DataFrame) -> DataFrame:
    """Largest non-null ticket count per store-day (repeated rows collapse)."""
    return (transactions.groupBy("date", "store_nbr")
            .agg(F.max("transactions").alias("transactions")))


def _flag(col: str):
    return F.when(F.col(col).isNull(), F.lit("No")).otherwise(F.lit("Yes"))


def _labels(holidays: DataFrame, start, end) -> tuple[DataFrame, DataFrame, DataFrame]:
    city_labels = (hol.city_holiday_labels(holidays, start, end)
                   .select("date", F.col("locale_name").alias("city"),
                           F.col("hols_type").alias("city_hols_type")))
    state_labels = (hol.state_holiday_label_per_day(holidays, start, end)
                    .select("date", F.col("locale_name").alias("state"),
                            F.col("hols_type").alias("state_hols_type")))
    nation_labels = (hol.national_holiday_labels(holidays, start, end)
                     .select("date", F.col("type").alias("nation_hols_type")))
    return city_labels, state_labels, nation_labels


def _attach(rows: DataFrame, stores: DataFrame, holidays: DataFrame, oil: DataFrame,
            transactions: DataFrame, start, end, broadcast_rows: int, small_stores: bool,
            small_transactions: bool) -> DataFrame:
    """Left-join every lookup to ``rows`` (which carry date and store_nbr)."""
    city_labels, state_labels, nation_labels = _labels(holidays, start, end)
    # Each label table is no larger than the holiday table, so one bounded
    # count of that table decides all three broadcasts.
    small_calendar = has_at_most(holidays, broadcast_rows)
    # The transaction counts come first: if they are too many to broadcast, the
    # rows are shuffled for them, and are still short.
    return (rows
            .join(broadcast_when(transactions_by_store_day(transactions), small_transactions),
                  ["date", "store_nbr"], "left")
            .join(broadcast_when(store_lookup(stores), small_stores), "store_nbr", "left")
            .join(broadcast_when(city_labels, small_calendar), ["date", "city"], "left")
            .join(broadcast_when(state_labels, small_calendar), ["date", "state"], "left")
            .join(broadcast_when(nation_labels, small_calendar), "date", "left")
            .join(broadcast_when(oil_by_date(oil), has_at_most(oil, broadcast_rows)), "date", "left"))


def with_lookups(rows: DataFrame, stores: DataFrame, holidays: DataFrame, oil: DataFrame,
                 transactions: DataFrame, start=hol.SALES_START, end=hol.SALES_END,
                 broadcast_rows: int = DEFAULT_BROADCAST_ROWS, streaming: bool | None = None) -> DataFrame:
    """Add every lookup column to ``rows``, which have ``date`` and ``store_nbr``.

    When the store list and the transaction counts are small, every lookup
    is broadcast and the rows are never shuffled.  Otherwise the lookups
    are first attached to the distinct store-days of the rows (a
    map-side-combined aggregate, far smaller than the rows), and the rows
    join that store-day table once on ``(date, store_nbr)``: one shuffle of
    the rows, on a key no store can make hot.
    """
    small_stores = has_at_most(stores, broadcast_rows)
    small_transactions = has_at_most(transactions, broadcast_rows)
    streaming = rows.isStreaming if streaming is None else streaming
    if (small_stores and small_transactions) or streaming:
        enriched = _attach(rows, stores, holidays, oil, transactions, start, end, broadcast_rows,
                           small_stores, small_transactions)
    else:
        store_days = rows.groupBy("date", "store_nbr").agg(F.count(F.lit(1)).alias("_lines"))
        lookup = _attach(store_days, stores, holidays, oil, transactions, start, end, broadcast_rows,
                         small_stores, small_transactions).drop("_lines")
        # A null date or store never matches a lookup row; such rows keep
        # null lookups through the left join.
        enriched = rows.join(lookup, ["date", "store_nbr"], "left")
    return (enriched
            .withColumn("city_hols", _flag("city_hols_type"))
            .withColumn("state_hols", _flag("state_hols_type"))
            .withColumn("nation_hols", _flag("nation_hols_type")))


def wide_table(train: DataFrame, stores: DataFrame, holidays: DataFrame, oil: DataFrame,
               transactions: DataFrame, start=hol.SALES_START, end=hol.SALES_END,
               broadcast_rows: int = DEFAULT_BROADCAST_ROWS, streaming: bool | None = None) -> DataFrame:
    """One enriched row per sales line, repeats included, in :data:`WIDE_COLUMNS`.

    City, state, store type and cluster come from ``stores`` (null for an
    unlisted store).  Holiday labels match by date and exact place name; the
    national label by date alone.  Flags are ``'Yes'`` when a label matched.
    """
    return with_lookups(train, stores, holidays, oil, transactions, start, end, broadcast_rows,
                        streaming).select(*WIDE_COLUMNS)


def clean_holiday_labels(wide: DataFrame) -> DataFrame:
    """Tidy the enriched table's holiday labels.

    In ``city_hols_type`` the text ``Additional,Transfer`` becomes
    ``Additional``; then a missing label in any of the three type columns
    becomes ``NotHoliday``.  Flags were set before, so ``NotHoliday`` goes
    with ``'No'``.  Oil price and transactions keep their nulls.
    """
    fixed = wide.withColumn(
        "city_hols_type",
        F.replace(F.col("city_hols_type"), F.lit("Additional,Transfer"), F.lit("Additional")))
    return fixed.fillna(NOT_HOLIDAY, subset=HOLIDAY_TYPE_COLUMNS).select(*WIDE_COLUMNS)


def join_row_audit(train: DataFrame, stores: DataFrame, holidays: DataFrame, oil: DataFrame,
                   transactions: DataFrame, start=hol.SALES_START, end=hol.SALES_END) -> DataFrame:
    """How many rows each enrichment step would add as a plain left join.

    A plain left join turns a line into ``max(1, matches)`` rows.  Rather
    than running six joins that may multiply rows, both sides are counted by
    key and the key counts are joined, so each step costs one aggregate of
    the sales lines by its key: ``sum(n_left * coalesce(n_right, 1))``.
    """
    observed = hol.observed_holidays(holidays, start, end)
    # Every step's key is a function of (date, store_nbr), so the sales lines
    # are counted once at that grain; each step then sums those counts.
    # Unlisted stores get null names, which match no holiday.
    store_keys = stores.select("store_nbr", "city", "state").dropDuplicates(["store_nbr"])
    lines = (train.groupBy("date", "store_nbr").agg(F.count(F.lit(1)).alias("n"))
             .join(bounded_broadcast(store_keys), "store_nbr", "left"))

    steps = [
        ("stores", stores.select("store_nbr"), ["store_nbr"], ["store_nbr"]),
        ("city_holidays",
         observed.filter(F.col("locale") == hol.LOCAL)
                 .select("date", F.col("locale_name").alias("city")),
         ["date", "city"], ["date", "city"]),
        ("state_holidays",
         hol.state_holiday_labels(holidays, start, end)
            .select("date", F.col("locale_name").alias("state")),
         ["date", "state"], ["date", "state"]),
        ("national_holidays",
         observed.filter(F.col("locale") == hol.NATIONAL).select("date"),
         ["date"], ["date"]),
        ("oil", oil.select("date"), ["date"], ["date"]),
        ("transactions", transactions.select("date", "store_nbr"),
         ["date", "store_nbr"], ["date", "store_nbr"]),
    ]
    reports = []
    for name, side, left_keys, right_keys in steps:
        left_counts = lines.groupBy(*left_keys).agg(F.sum("n").alias("n_left"))
        right_counts = side.groupBy(*right_keys).agg(F.count(F.lit(1)).alias("n_right"))
        joined = left_counts.join(bounded_broadcast(right_counts), left_keys, "left")
        reports.append(joined.agg(
            F.lit(name).alias("step"),
            F.sum("n_left").cast("bigint").alias("rows_before"),
            F.sum(F.col("n_left") * F.coalesce(F.col("n_right"), F.lit(1))).cast("bigint")
             .alias("rows_after")))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out.select("step", "rows_before", "rows_after",
                      (F.col("rows_after") - F.col("rows_before")).alias("added_rows"))

"""Daily sales along the geographic hierarchy: country > state > city.

Sales lines are summed once at the (state, city, date) grain -- a map-side
partial aggregate, so the shuffle carries at most one row per city-day per
task -- and the three levels are rolled up from that small table.  The
windows of the trailing means then partition by (level, member): one row
per day per member, whatever the size of the sales table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_panel.functions.sizing import DEFAULT_BROADCAST_ROWS, bounded_broadcast, has_at_most
from retail_panel.operators.rolling import with_trailing_means

#: Hierarchy level -> the store column naming its members (None: one member).
LEVELS = {"country": None, "state": "state", "city": "city"}

SALES_TYPE = "decimal(20,3)"


def _sum_sales(col: str = "sales"):
    # Sum non-null sales; null when a group has none.  Sums of DECIMAL(10,3)
    # are DECIMAL(20,3) and the roll-up keeps that type.
    return F.sum(col).cast(SALES_TYPE)


def sales_by_place_day(train: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales per (state, city, date); unlisted stores form the null place.

    A small store list is broadcast to the lines, which are then summed
    once.  Otherwise the lines are first summed per store-day (map-side
    combined, so a store holding a large share of lines is reduced before
    any shuffle) and only those sums meet the store list.
    """
    places = stores.select("store_nbr", "state", "city")
    if has_at_most(places, DEFAULT_BROADCAST_ROWS):
        located = train.select("store_nbr", "date", "sales").join(F.broadcast(places), "store_nbr", "left")
    else:
        located = (train.groupBy("store_nbr", "date").agg(F.sum("sales").alias("sales"))
                   .join(places, "store_nbr", "left"))
    return located.groupBy("state", "city", "date").agg(_sum_sales().alias("sales"))


def hierarchy_sales(train: DataFrame, stores: DataFrame, levels=("country", "state", "city")) -> DataFrame:
    """Daily sales per ``(level, member, date)``.

    ``country`` has a null member and counts every line; ``state`` and
    ``city`` leave out lines of stores missing from ``stores``.
    """
    unknown = [lv for lv in levels if lv not in LEVELS]
    if unknown:
        raise ValueError(f"unknown hierarchy level(s) {unknown}; expected one of {list(LEVELS)}")
    base = sales_by_place_day(train, stores)
    parts = []
    for level in levels:
        col = LEVELS[level]
        if col is None:
            part = base.groupBy("date").agg(_sum_sales().alias("sales")).select(
                F.lit(level).alias("level"), F.lit(None).cast("string").alias("member"),
                "date", "sales")
        else:
            part = (base.filter(F.col(col).isNotNull())
                    .groupBy(col, "date").agg(_sum_sales().alias("sales"))
                    .select(F.lit(level).alias("level"), F.col(col).alias("member"),
                            "date", "sales"))
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hierarchy_sales_averages(train: DataFrame, stores: DataFrame,
                             levels=("country", "state", "city")) -> DataFrame:
    """Daily sales with trailing weekly, monthly, quarterly and yearly means
    per level and member, the current day left out."""
    return with_trailing_means(hierarchy_sales(train, stores, levels), ["level", "member"])


def member_sales_averages(train: DataFrame, stores: DataFrame, level: str, name: str) -> DataFrame:
    """The daily sales and trailing means of one named state or city.

    Raises ``ValueError`` for a level other than ``state`` or ``city`` (the
    country has no named members) and for a name that ``stores`` does not
    hold at that level.  The member filter is applied to the store list
    before the join, so only that member's lines are aggregated.
    """
    if level not in ("state", "city"):
        raise ValueError(f"level must be 'state' or 'city' when a name is given, not {level!r}")
    members = stores.filter(F.col(level) == F.lit(name))
    if members.isEmpty():
        known = [r[0] for r in stores.select(level).distinct().orderBy(level).limit(50).collect()]
        raise ValueError(f"{name!r} is not a {level} of the store list; some known: {known}")
    keep = bounded_broadcast(members.select("store_nbr").distinct())
    lines = train.join(keep, "store_nbr", "left_semi")
    daily = (lines.groupBy("date").agg(_sum_sales().alias("sales"))
             .select(F.lit(name).alias("member"), "date", "sales"))
    return with_trailing_means(daily, ["member"])

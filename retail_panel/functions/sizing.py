"""Size-checked broadcast joins.

A dimension is broadcast only after a bounded count has shown it is small:
``limit(max_rows + 1).count()`` stops reading once the bound is passed, so
the check itself never scans a large table in full.  Beyond the bound the
side is joined as it is, and Spark plans a shuffle join (which adaptive
execution may still turn into a broadcast once it has measured the side).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest number of rows a dimension may have to be broadcast.  Dimension
#: rows here are a few short columns, so a million rows stay in the tens of MB.
DEFAULT_BROADCAST_ROWS = 1_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows (bounded scan)."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def broadcast_when(df: DataFrame, small: bool) -> DataFrame:
    """Mark ``df`` for broadcast when a size check already passed.

    Lets one bounded count of a source table cover every side derived from
    it by filters and aggregates, which can only be smaller.
    """
    return F.broadcast(df) if small else df

"""Row numbering over a whole table without funnelling it into one task.

``row_number()`` over a window with no partition moves every row to a
single task.  That is fine for a report with one row per city, but not for
one with a row per store when stores number in the millions.  Here the rows
are range-partitioned and sorted within partitions by the order keys, so
partition ``i`` holds the ``i``-th slice of the order; the slice sizes give
each partition's offset, and a row's number is its offset plus its
position in the partition.  Partition ids and positions are taken as
columns and written once, so the sizes and the numbering agree even if the
rows are read back in another layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_panel.plans.output import materialize

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def _orders(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def numbered(df: DataFrame, order: Sequence[Column | str], name: str = "row_num",
             partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order``, computed in parallel."""
    cols = _orders(order)
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    sorted_parts = materialize(ranged.sortWithinPartitions(*cols)
                               .withColumn("_pid", F.spark_partition_id())
                               .withColumn("_mid", F.monotonically_increasing_id()), "numbered")
    sizes = sorted_parts.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    position = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    out = (sorted_parts.join(F.broadcast(offsets), "_pid")
           .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + position + 1).cast("int")))
    return out.select(name, *df.columns)

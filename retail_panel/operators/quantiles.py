"""Quantiles, fences and box statistics by group.

Quantiles are linear between order statistics: for ``n`` sorted values and
probability ``p`` the position is ``p (n - 1)`` counted from 0.

* :func:`series_quantiles` suits groups bounded in size (one store's days):
  one sort per group ranks its values.
* :func:`exact_quantiles` suits groups of any size (every Tuesday of every
  store, a whole column).  It works on :func:`counted` values: however often a
  value is repeated, it is one row.  Those rows are sorted by range over all
  tasks, the sizes of the ranges tell in which ones the order statistics lie,
  and only these are looked at again.
* :func:`approx_quantiles` returns ``percentile_approx`` values directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_panel.functions.sizing import bounded_broadcast
from retail_panel.plans.output import materialize

#: Relative rank accuracy of approximate quantiles.
SKETCH_ACCURACY = 10_000


def _names(probs: Sequence[float], names: Sequence[str] | None) -> list[str]:
    return list(names) if names else [f"q{i}" for i in range(len(probs))]


def series_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                     names: Sequence[str] | None = None) -> DataFrame:
    """Exact quantiles of ``value`` per group, for groups of bounded size.

    One sort per group ranks the values; only the two order statistics
    around each quantile position are kept and interpolated.
    """
    cols = _names(probs, names)
    keys = list(keys)
    v = F.col(value).cast("double")
    ordered = Window.partitionBy(*keys).orderBy("_v")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = (df.select(*keys, v.alias("_v")).filter(F.col("_v").isNotNull())
              .select(*keys, "_v", (F.row_number().over(ordered) - 1).alias("_r"),
                      F.count(F.lit(1)).over(whole).alias("n")))
    pos = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    wanted = F.lit(False)
    for x in pos:
        wanted = wanted | (F.col("_r") == F.floor(x)) | (F.col("_r") == F.ceil(x))
    picked = ranked.filter(wanted).groupBy(*keys).agg(
        F.first("n").alias("n"),
        *[F.max(F.when(F.col("_r") == F.floor(x), F.col("_v"))).alias(f"_a{i}") for i, x in enumerate(pos)],
        *[F.max(F.when(F.col("_r") == F.ceil(x), F.col("_v"))).alias(f"_z{i}") for i, x in enumerate(pos)])
    out = [(F.col(f"_a{i}") + (x - F.floor(x)) * (F.col(f"_z{i}") - F.col(f"_a{i}"))).alias(c)
           for i, (x, c) in enumerate(zip(pos, cols))]
    return picked.select(*keys, "n", *out)


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                     names: Sequence[str] | None = None, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Approximate quantiles per group (rank error at most ``n / accuracy``),
    with the exact non-null count ``n``; memory per group is bounded."""
    cols = _names(probs, names)
    q = F.percentile_approx(F.col(value).cast("double"),
                            F.array(*[F.lit(float(p)) for p in probs]), accuracy)
    agg = df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(value).alias("n"), q.alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(c) for i, c in enumerate(cols)])


def counted(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``_n`` rows for each distinct non-null value ``_v`` of every group, written once."""
    return materialize(df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
                       .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_n")), "value_counts")


def exact_quantiles(counts: DataFrame, keys: Sequence[str], probs: Sequence[float],
                    names: Sequence[str] | None = None, slices: int | None = None) -> DataFrame:
    """Exact linear quantiles per group of :func:`counted` values, for groups of any size.

    ``slices`` sets the number of ranges (default: as many as Spark sees fit).
    """
    cols, keys, place = _names(probs, names), list(keys), [*keys, "_slice"]
    ranged = counts.repartitionByRange(*([slices] if slices else []), *keys, "_v")
    sliced = materialize(ranged.withColumn("_slice", F.spark_partition_id()), "value_slices")
    # One row per group and range: how many values lie before it and in it.
    sizes = sliced.groupBy(*place).agg(F.sum("_n").alias("_in"))
    group = Window.partitionBy(*keys)
    sizes = sizes.select(*place, "_in", (F.sum("_in").over(group.orderBy("_slice")) - F.col("_in")).alias("_before"),
                         F.sum("_in").over(group).alias("n"))
    ranks = [rank(F.lit(float(p)) * (F.col("n") - 1)).cast("long") for p in probs for rank in (F.floor, F.ceil)]

    def holds(start: Column, size: Column) -> list[Column]:
        return [(rank >= start) & (rank < start + size) for rank in ranks]

    sought = materialize(sizes.filter(F.array_contains(F.array(*holds(F.col("_before"), F.col("_in"))), True)), "sought_slices")
    ahead = F.sum("_n").over(Window.partitionBy(*place).orderBy("_v")) - F.col("_n")
    rows = (sliced.join(bounded_broadcast(sought), place)
            .withColumn("_start", F.col("_before") + ahead))
    found = rows.groupBy(*keys).agg(F.first("n").alias("n"), *[
        F.max(F.when(hit, F.col("_v"))).alias(f"_r{i}") for i, hit in enumerate(holds(F.col("_start"), F.col("_n")))])
    out = []
    for i, (p, name) in enumerate(zip(probs, cols)):
        position, low, high = F.lit(float(p)) * (F.col("n") - 1), F.col(f"_r{2 * i}"), F.col(f"_r{2 * i + 1}")
        out.append((low + (position - F.floor(position)) * (high - low)).alias(name))
    return found.select(*keys, "n", *out)


def box_stats(counts: DataFrame, keys: Sequence[str], quartiles: DataFrame) -> DataFrame:
    """Tukey box statistics from per-group quartiles ``q1``, ``median``, ``q3``.

    Fences are ``q1 - 1.5 iqr`` and ``q3 + 1.5 iqr``; whiskers are the most
    extreme values inside the fences (fences included); outliers are the
    values outside.  One more aggregate pass over the :func:`counted` values.
    """
    keys = list(keys)
    low, high = fence_columns(F.col("q1"), F.col("q3"))
    fences = materialize(quartiles.withColumns({"lower_fence": low, "upper_fence": high}), "fences")
    v = F.col("_v")
    inside = (v >= F.col("lower_fence")) & (v <= F.col("upper_fence"))
    extent = (counts.join(bounded_broadcast(fences.select(*keys, "lower_fence", "upper_fence")), keys)
              .groupBy(*keys)
              .agg(F.min(F.when(inside, v)).alias("whisker_low"),
                   F.max(F.when(inside, v)).alias("whisker_high"),
                   F.sum(F.when(~inside, F.col("_n"))).alias("outliers")))
    return (fences.join(extent, keys, "left")
            .select(*keys, "n", "q1", "median", "q3", "lower_fence", "upper_fence",
                    "whisker_low", "whisker_high",
                    F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers")))


def fence_columns(q1: Column, q3: Column) -> tuple[Column, Column]:
    """Lower and upper Tukey fences."""
    iqr = q3 - q1
    return q1 - 1.5 * iqr, q3 + 1.5 * iqr

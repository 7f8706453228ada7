"""Stores whose daily sales move alike, as comparison stores for a trial.

Every store has to be compared with every other one.  Stores are dealt into
blocks of a fixed number, and one task compares two blocks by matrix products
over their days, so neither a pair of stores nor its days ever become rows: a
task returns the best few of each store, and these are ranked at the end.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_panel.plans.output import materialize

#: Days that two stores must share: a full year.
MIN_SHARED_DAYS = 365
#: Stores in a block.  Two blocks over ten years of days take about 100 MB.
BLOCK_STORES = 500
#: Below this share of its usual variance, a store's variance over the shared
#: days is taken from those days alone, as differences of large sums lose digits.
SMALL_VARIANCE = 1e-3

MATCH_SCHEMA = "store_nbr long, similar_store long, correlation double, shared_days long"


def _by_day(block: pd.DataFrame, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Standardised sales of each store by day (0 where it has none), and where it has some."""
    sales, present = np.zeros((len(block), len(days))), np.zeros((len(block), len(days)))
    for row, (dates, values) in enumerate(zip(block["days"], block["sales"])):
        at = np.searchsorted(days, dates)
        spread = np.std(values)
        sales[row, at] = (values - np.mean(values)) / (spread if spread > 0 else 1.0)
        present[row, at] = 1.0
    return sales, present


def correlations(left: pd.DataFrame, right: pd.DataFrame, min_shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation over shared days, and their number, for each store of
    ``left`` (rows) with each of ``right`` (columns).

    Pairs that are not comparable have ``-inf``.
    """
    days = np.unique(np.concatenate([*left["days"], *right["days"]]))
    (x, in_x), (y, in_y) = _by_day(left, days), _by_day(right, days)
    shared = in_x @ in_y.T
    n = np.maximum(shared, 1)
    sum_x, sum_y = x @ in_y.T, in_x @ y.T
    var_x, var_y = (x * x) @ in_y.T / n - (sum_x / n) ** 2, in_x @ (y * y).T / n - (sum_y / n) ** 2
    enough, clear = shared >= min_shared, np.minimum(var_x, var_y) > SMALL_VARIANCE
    found = np.full(shared.shape, -np.inf)
    np.divide(x @ y.T / n - sum_x * sum_y / n ** 2, np.sqrt(np.abs(var_x * var_y)), out=found, where=enough & clear)
    for i, j in np.argwhere(enough & ~clear):
        both = (in_x[i] * in_y[j]) > 0
        a, b = x[i, both], y[j, both]
        if np.ptp(a) > 0 and np.ptp(b) > 0:
            a, b = a - a.mean(), b - b.mean()
            found[i, j] = (a / np.linalg.norm(a)) @ (b / np.linalg.norm(b))
    return np.round(found, 6) + 0.0, shared.astype("int64")


def _best(stores: np.ndarray, others: np.ndarray, found: np.ndarray, shared: np.ndarray, count: int) -> pd.DataFrame:
    """Each store's ``count`` best matches; ``others`` ascend, so ties go to the smaller number."""
    order = np.argsort(-found, axis=1, kind="stable")[:, :count]
    rows = np.repeat(np.arange(len(stores)), order.shape[1])
    best = pd.DataFrame({"store_nbr": stores[rows], "similar_store": others[order.ravel()],
                         "correlation": found[rows, order.ravel()], "shared_days": shared[rows, order.ravel()]})
    return best[np.isfinite(best["correlation"])]


def comparable_stores(daily: DataFrame, count: int = 10, min_shared: int = MIN_SHARED_DAYS,
                      block_stores: int = BLOCK_STORES) -> DataFrame:
    """The ``count`` stores whose ``sales_sum`` correlates most with each store's.

    Two stores are comparable if they share ``min_shared`` days and neither sold
    the same amount on all of them.  Days without sales figures do not count.
    """
    day = F.struct(F.unix_date("date").alias("day"), F.col("sales_sum").alias("sales"))
    series = materialize(
        daily.filter(F.col("sales_sum").isNotNull()).groupBy("store_nbr")
        .agg(F.sort_array(F.collect_list(day)).alias("line"))
        .filter(F.size("line") >= min_shared)
        .select("store_nbr", F.col("line.day").alias("days"), F.col("line.sales").alias("sales")), "store_series")
    blocks = -(-series.count() // block_stores) or 1
    own, other = F.pmod(F.hash("store_nbr"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = (series.withColumn("own", own).withColumn("other", other)
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        low, high = key
        rows = rows.sort_values("store_nbr")
        left, right = rows[rows["own"] == low], rows[rows["own"] == high]
        if left.empty or right.empty:
            return pd.DataFrame({"store_nbr": [], "similar_store": [], "correlation": [], "shared_days": []})
        found, shared = correlations(left, right, min_shared)
        a, b = left["store_nbr"].to_numpy(), right["store_nbr"].to_numpy()
        if low == high:  # take each pair once, so that both directions agree to the last digit
            found = np.where(np.tri(len(a), k=-1, dtype=bool), found, found.T)
            np.fill_diagonal(found, -np.inf)
            return _best(a, b, found, shared, count)
        return pd.concat([_best(a, b, found, shared, count), _best(b, a, found.T, shared.T, count)])

    matches = dealt.groupBy("low", "high").applyInPandas(compare, MATCH_SCHEMA)
    best_first = Window.partitionBy("store_nbr").orderBy(F.desc("correlation"), "similar_store")
    return (matches.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= count)
            .select("store_nbr", "rank", "similar_store", "correlation", "shared_days"))

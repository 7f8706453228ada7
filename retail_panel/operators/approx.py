"""Approximate aggregates for very large sales tables.

Each runs in one map-side-combined aggregate with bounded memory per group:
HyperLogLog sketches for distinct counts (which hold small groups exactly),
Greenwald-Khanna summaries for quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_panel.functions.sizing import bounded_broadcast

#: Binary logarithm of the distinct-count sketches' size; 14 errs by 0.8% on large groups.
DISTINCT_LOG_SIZE = 14
#: Rank accuracy of the quantile summaries (error at most n / accuracy).
QUANTILE_ACCURACY = 10_000
DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_family_counts(train: DataFrame, stores: DataFrame, log_size: int = DISTINCT_LOG_SIZE) -> DataFrame:
    """Estimated distinct families per store and distinct stores per city."""
    per_store = (train.groupBy("store_nbr")
                 .agg(F.hll_sketch_estimate(F.hll_sketch_agg("family", log_size)).alias("approx_count"))
                 .select(F.lit("families_per_store").alias("kind"),
                         F.col("store_nbr").cast("string").alias("member"),
                         F.col("approx_count").cast("bigint").alias("approx_count")))
    # Distinct stores of the lines are few; only they meet the store list.
    per_city = (train.select("store_nbr").distinct()
                .join(bounded_broadcast(stores.select("store_nbr", "city")), "store_nbr")
                .groupBy("city")
                .agg(F.hll_sketch_estimate(F.hll_sketch_agg("store_nbr", log_size)).alias("approx_count"))
                .select(F.lit("stores_per_city").alias("kind"), F.col("city").alias("member"),
                        F.col("approx_count").cast("bigint").alias("approx_count")))
    return per_store.unionByName(per_city)


def approx_sales_quantiles(train: DataFrame, probs=DECILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of line-level sales per family, long format."""
    agg = (train.filter(F.col("sales").isNotNull()).groupBy("family")
           .agg(F.count("sales").alias("n"),
                F.percentile_approx(F.col("sales").cast("double"),
                                    F.array(*[F.lit(float(p)) for p in probs]), accuracy).alias("_q")))
    return agg.select("family", F.explode(F.arrays_zip(
        F.array(*[F.lit(float(p)) for p in probs]).alias("q"), F.col("_q").alias("value"))).alias("z"), "n") \
        .select("family", F.col("z.q").alias("q"), "n", F.col("z.value").alias("value"))

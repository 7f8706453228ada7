"""Connected components of a link table, by repeated star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_panel.plans.output import materialize


def components(links: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node of ``links`` (columns ``a``, ``b``).

    ``component`` is the smallest node reachable.  Large-star and small-star
    steps (Kiveris et al. 2014) alternate until nothing changes, about
    log(n) ** 2 times at most; each step is a group minimum and a join.
    """
    def lowest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))

    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(lowest(both), "a").where("b > a AND b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = large.join(lowest(large), "a")
        edges = materialize(small.select("b", "low").where("b <> low").union(small.select("a", "low")).toDF("a", "b").distinct(), "stars")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
        edges.select("b", "b").distinct())

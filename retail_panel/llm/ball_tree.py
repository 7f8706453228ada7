"""Exact top-k search by inner product with a ball tree per shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_panel.plans.output import materialize

#: Vectors in a tree's leaf and in a shard.
LEAF, SHARD = 64, 16_384


class BallTree:
    """Balls around halves of halves of the vectors, cut where they spread most."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.whole, self.vectors = ids, vectors, vectors.astype(np.float64)
        self.longest = np.sqrt((self.vectors ** 2).sum(axis=1).max())
        self.balls: list[tuple[np.ndarray, float, np.ndarray | None, int, int]] = []  # centre, radius, leaf's rows, children
        self.root = self.build(np.arange(len(ids)))

    def build(self, rows: np.ndarray) -> int:
        points = self.vectors[rows]
        centre = points.mean(axis=0)
        distance = np.sqrt(((points - centre) ** 2).sum(axis=1))
        if len(rows) <= LEAF or not distance.any():
            self.balls.append((centre, distance.max(), rows, -1, -1))
        else:
            far = points[distance.argmax()]
            other = points[((points - far) ** 2).sum(axis=1).argmax()]
            order = np.argpartition(points @ (other - far), len(rows) // 2)
            left, right = self.build(rows[order[:len(rows) // 2]]), self.build(rows[order[len(rows) // 2:]])
            self.balls.append((centre, distance.max(), None, left, right))
        return len(self.balls) - 1

    def scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Exact inner products; floating point holds them up to 2 ** 53, Python's integers beyond."""
        if self.longest * np.sqrt((query.astype(np.float64) ** 2).sum()) < 2 ** 52:
            return (self.vectors[rows] @ query).astype(np.int64)
        return self.whole[rows].astype(object) @ query.astype(object)

    def search(self, query_id: int, query: np.ndarray, k: int, least: float) -> list[tuple[int, int]]:
        """The ``k`` best (score, id) for the whole-number query, leaving out what cannot reach ``least``."""
        whole, query = query, query.astype(np.float64)
        norm, found = np.sqrt(query @ query), []
        bound = lambda ball: self.balls[ball][0] @ query + norm * self.balls[ball][1]
        stack = [(bound(self.root), self.root)]
        while stack:
            best, ball = stack.pop()
            if best + 1e-9 * abs(best) + 1e-6 < least:  # room for rounding
                continue
            _, _, rows, left, right = self.balls[ball]
            if rows is None:
                stack += sorted([(bound(left), left), (bound(right), right)])
                continue
            scores = self.scores(rows, whole)
            near = (scores >= least) & (self.ids[rows] != query_id)
            found += zip((-scores[near]).tolist(), self.ids[rows[near]].tolist(), strict=True)
            if len(found) > k:
                found = sorted(found)[:k]
            if len(found) == k:
                least = max(least, -max(found)[0])
        return [(-score, vec_id) for score, vec_id in sorted(found)]


def scaled(vector: Column) -> Column:
    """Components as whole numbers: floor of 1024 times each."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * 1024).cast("long"))


def _searched(rows: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Search sorted rows: the vectors of each shard, and after them the queries that it is asked."""
    shard, ids, vectors, tree = None, [], [], None
    for batch in rows:
        found: list[tuple[int, int, int]] = []
        for *place, is_query, vec_id, vector, least in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if place != shard:
                shard, ids, vectors, tree = place, [], [], None
            if not is_query:
                ids.append(vec_id)
                vectors.append(vector)
            elif ids:
                tree = tree or BallTree(np.array(ids), np.array(vectors, np.int64))
                least = float("-inf") if least is None else least
                found += [(vec_id, other, score) for score, other in tree.search(vec_id, np.array(vector, np.int64), k, least)]
        columns = zip(*found, strict=True) if found else ([], [], [])
        yield pa.record_batch([pa.array(list(column), pa.int64()) for column in columns], ["query_id", "vec_id", "score"])


def top_by_inner_product(vectors: DataFrame, every: int = 100, k: int = 10) -> DataFrame:
    """For each vector whose ``vec_id`` is divisible by ``every``, the ``k`` best others.

    Returns ``query_id, rank, vec_id, score``; ties go to the smaller
    ``vec_id``.  Vectors are compared as :func:`scaled`; scores must fit a long.
    A row without an id or with a null, empty or non-finite vector takes no
    part, and vectors of different lengths never meet.  Repeated rows of one
    ``vec_id`` and vector count once.

    Vectors are spread over shards of bounded size.  In a first round each query
    looks at one shard, which gives a score that its k-th best reaches at least;
    all shards then search with that score.  A shard's tree is built once a
    round, and its queries stream past it.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = materialize(vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
                         .select("vec_id", scaled(F.col("embedding")).alias("vector")).distinct(), "vectors")
    n_shards = usable.count() // SHARD + 1
    place = [F.size("vector").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).cast("int").alias("shard")]
    nothing = F.lit(None).cast("long").alias("least")
    held = usable.select(*place, F.lit(False).alias("is_query"), "vec_id", "vector", nothing)
    queries = usable.where(F.col("vec_id") % every == 0)

    def searched(asked: DataFrame) -> DataFrame:
        rows = held.unionByName(asked).repartition("length", "shard").sortWithinPartitions("length", "shard", "is_query")
        return rows.mapInArrow(lambda batches: _searched(batches, k), "query_id long, vec_id long, score long")

    first = queries.select(*place, F.lit(True).alias("is_query"), "vec_id", "vector", nothing)
    reached = (searched(first).groupBy("query_id").agg(F.min("score").alias("lowest"), F.count("*").alias("n"))
               .select(F.col("query_id").alias("vec_id"), F.when(F.col("n") >= k, F.col("lowest")).alias("least")))
    second = queries.join(reached, "vec_id", "left").select(
        place[0], F.explode(F.sequence(F.lit(0), F.lit(int(n_shards) - 1))).alias("shard"), F.lit(True).alias("is_query"), "vec_id", "vector", "least")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (searched(second).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

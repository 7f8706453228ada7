"""Exact k-means over whole numbers, with most distances ruled out by a few cached ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_panel.llm.ball_tree import scaled
from retail_panel.plans.output import materialize

#: Components below this size have squared distances that 64-bit arithmetic holds.
SMALL = 2 ** 27
#: Share of the squared lengths that bounds may be off by rounding.
ROUNDING = 1e-7


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number vectors to a point."""
    kind = np.int64 if max(np.abs(vectors).max(initial=0), np.abs(point).max(initial=0)) < SMALL else object
    apart = vectors.astype(kind) - point.astype(kind)
    return (apart * apart).sum(axis=1)


class Simplex:
    """Turns distances to pivots into coordinates.

    The pivots span a flat base; a vector's distances to them fix its foot on
    the base and its height over it, as the apex of a simplex.  Two vectors are
    at least as far apart as their apexes, and at most as far as if one of them
    stood on the other side of the base.  Pivots that add no dimension are
    harmless.
    """

    def __init__(self, pivots: np.ndarray):
        self.pivots = pivots.copy()
        edges = (pivots[1:] - pivots[0]).astype(np.float64)
        axes = np.zeros((0, pivots.shape[1]))
        for edge in edges:
            for _ in range(2):  # the second turn removes what rounding left
                edge = edge - (edge @ axes.T) @ axes
            if np.linalg.norm(edge) > 1e-3 * max(1, np.linalg.norm(edges, axis=1).max()):
                axes = np.vstack([axes, edge / np.linalg.norm(edge)])
        self.corners = edges @ axes.T
        self.solve = np.linalg.pinv(self.corners) if axes.size else np.zeros((0, len(edges)))

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates on the base, and the height as the last one."""
        squared = np.column_stack([squared_distances(vectors, pivot) for pivot in self.pivots]).astype(np.float64)
        foot = (squared[:, :1] - squared[:, 1:] + (self.corners ** 2).sum(axis=1)) / 2 @ self.solve.T
        height = np.sqrt(np.maximum(squared[:, 0] - (foot ** 2).sum(axis=1), 0))
        return np.column_stack([foot, height])


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, tops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (ties: the first) and its squared distance.

    ``apexes`` and ``tops`` are the coordinates of vectors and centroids.  Only
    centroids that could be nearest by them are compared exactly.
    """
    low = ((apexes[:, None, :] - tops[None]) ** 2).sum(axis=2)
    high = low + 4 * np.outer(apexes[:, -1], tops[:, -1])
    room = ROUNDING * ((apexes ** 2).sum(axis=1) + (tops ** 2).sum(axis=1).max() + 1)
    possible = low <= (high.min(axis=1) + room)[:, None]
    cluster, distance = np.full(len(vectors), -1), np.zeros(len(vectors), object)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, number])
        found = squared_distances(vectors[rows], centroid)
        closer = (cluster[rows] < 0) | (found < distance[rows])
        cluster[rows[closer]], distance[rows[closer]] = number, found[closer]
    return cluster, distance


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def _lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), pa.array(rows.ravel(), kind))


def _with_apexes(vectors: DataFrame, simplex: Simplex) -> DataFrame:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                apexes = simplex.apexes(_matrix(batch["vector"], np.int64))
                yield pa.record_batch([batch["vec_id"], batch["vector"], _lists(apexes, pa.float64())], ["vec_id", "vector", "apex"])

    return vectors.mapInArrow(add, "vec_id long, vector array<long>, apex array<double>")


def _sums(vectors: DataFrame, simplex: Simplex, centroids: np.ndarray) -> dict[int, list[int]]:
    """The sums of the components, and the number, of the vectors nearest to each centroid."""
    tops = simplex.apexes(centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch["vector"], np.int64)
            cluster, _ = nearest(rows, _matrix(batch["apex"], np.float64), centroids, tops) if len(batch) else ((), ())
            for number in np.unique(cluster).astype(int):
                chosen = rows[cluster == number]
                yield pa.record_batch([pa.array([number], pa.int32()), pa.array([[*chosen.sum(axis=0).tolist(), len(chosen)]])], ["cluster", "sums"])

    parts = vectors.mapInArrow(add, "cluster int, sums array<long>").select("cluster", F.posexplode("sums").alias("place", "part"))
    totals = parts.groupBy("cluster", "place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    found: dict[int, list[int]] = {}
    for row in totals.orderBy("cluster", "place").collect():  # one row for each centroid and component
        found.setdefault(row.cluster, []).append(int(row.total))
    return found


def _assigned(vectors: DataFrame, simplex: Simplex, centroids: np.ndarray) -> DataFrame:
    tops = simplex.apexes(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cluster, distance = nearest(_matrix(batch["vector"], np.int64), _matrix(batch["apex"], np.float64), centroids, tops)
                yield pa.record_batch([batch["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance.tolist(), pa.int64())],
                                      ["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(assign, "vec_id long, cluster int, distance long")


def _table(spark: SparkSession, centroids: np.ndarray) -> DataFrame:
    return spark.createDataFrame(list(enumerate(centroids.tolist())), "cluster int, centroid array<long>")


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, length: int = 64, seed: int = 3) -> tuple[DataFrame, DataFrame]:
    """Cluster the column ``embedding`` in ``rounds`` rounds of k-means, exactly and repeatably.

    Returns the vectors (``vec_id, cluster, distance``) and the clusters
    (``cluster, centroid, cluster_inertia, inertia``; clusters without vectors
    are left out).  Vectors with another length, or with null or non-finite
    components, take no part.  Components become ``floor(1024 * x)``.  The first
    centroids are the ``k`` vectors (all, if fewer) whose ``seed:vec_id`` has the
    smallest SHA-256.  Each round takes every vector to its nearest centroid
    (ties: the smaller number) and moves centroids to the floor of their vectors'
    mean; one without vectors stays.  Repeated rows count each.  A row without an
    id is clustered like others.  An empty table gives empty ones.  Squared
    distances must fit a long.

    The distances to the first centroids are computed once and kept as
    coordinates, which rule out most centroids in every round.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.where((F.size("embedding") == length) & finite)
              .select("vec_id", scaled(F.col("embedding")).alias("vector")))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = usable.orderBy(key, "vector").limit(k).collect()
    spark = vectors.sparkSession
    if not first:
        none = spark.createDataFrame([], "cluster int, centroid array<long>, cluster_inertia decimal(30,0), inertia decimal(38,0)")
        return usable.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), none
    centroids = np.array([row.vector for row in first], np.int64)
    simplex = Simplex(centroids)
    placed = materialize(_with_apexes(usable, simplex), "vectors_with_apexes")
    for _ in range(rounds):
        for number, (*sums, n) in _sums(placed, simplex, centroids).items():
            centroids[number] = [total // n for total in sums]
    assigned = materialize(_assigned(placed, simplex, centroids), "clustered_vectors")
    inertia = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("cluster_inertia"))
    inertia = inertia.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()).cast("decimal(38,0)"))  # one row for each cluster
    return assigned, _table(spark, centroids).join(inertia, "cluster")

"""Clusters of vectors around centroids, each vector's centroid found by the threshold algorithm.

Every dimension keeps the centroids in the order of that component.  A vector walks
all these lists outward from its own values, nearest components first, and measures
each centroid it meets.  One not met yet is at least as far away as the next
components of all lists together; once that sum strictly exceeds the best distance,
no other centroid can be nearer or as near (Fagin et al., 2001).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.tables import stored

_FAR = np.iinfo(np.int64).max
#: Vectors that walk the lists side by side; what they hold takes some 10 MB.
AT_ONCE = 4096


class SortedCentroids:
    """Centroids with whole components, and their order in every dimension."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        self.sorted = np.take_along_axis(centroids, self.order, axis=0)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each vector's nearest centroid (ties: the smaller one) and its squared distance."""
        k, each = len(self.centroids), np.arange(vectors.shape[1])
        distance = np.full((len(vectors), k), _FAR)
        above = np.column_stack([np.searchsorted(self.sorted[:, d], vectors[:, d]) for d in each])
        below, still = above - 1, np.arange(len(vectors))
        while len(still):
            x, low, high = vectors[still], below[still], above[still]
            down = np.where(low >= 0, x - self.sorted[np.maximum(low, 0), each], _FAR)
            up = np.where(high < k, self.sorted[np.minimum(high, k - 1), each] - x, _FAR)
            # a list read to its end has shown every centroid
            going = (distance[still] == _FAR).any(axis=1)
            frontier = np.minimum(down, up)[going]
            going[going] = (frontier * frontier).sum(axis=1) <= distance[still[going]].min(axis=1)
            still, x, low, high = still[going], x[going], low[going], high[going]
            lower = (down <= up)[going]
            met = np.zeros((len(still), k), bool)
            met[np.arange(len(still))[:, None], self.order[np.where(lower, low, high), each]] = True
            row, centroid = np.nonzero(met & (distance[still] == _FAR))
            apart = x[row] - self.centroids[centroid]
            distance[still[row], centroid] = (apart * apart).sum(axis=1)
            below[still], above[still] = low - lower, high + ~lower
        best = distance.argmin(axis=1)
        return best, distance[np.arange(len(best)), best]


def whole_vectors(table: DataFrame, dimensions: int, scale: float, id_col: str, vector_col: str) -> DataFrame:
    """(id, v array<int>): floor(scale * x) of every component of the vectors that take part."""
    most = int((2**63 / dimensions) ** 0.5 / 2) - 1

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column(1)), dimensions), False))
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)
            valid = np.isfinite(x).all(axis=1)
            v = np.floor(scale * x[valid])
            if v.size and np.abs(v).max() > most:
                raise ValueError(f"a component beyond {most / scale:.0f}: squared distances would not fit 64 bits")
            yield pa.record_batch([batch.column(0).filter(pa.array(valid)), pa.ListArray.from_arrays(
                pa.array(np.arange(0, v.size + 1, dimensions, dtype=np.int32)), pa.array(v.reshape(-1).astype(np.int32)))], ["id", "v"])

    return table.select(F.col(id_col).cast("long"), F.col(vector_col).cast("array<double>")).mapInArrow(scaled, "id long, v array<int>")


def _assigned(batches: Iterator[pa.RecordBatch], centroids: SortedCentroids) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, vectors, centroid numbers, distances) of all rows, a few thousand at a time."""
    for batch in batches:
        for at in range(0, len(batch), AT_ONCE):
            part = batch.slice(at, AT_ONCE)
            v = part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(part), -1)
            yield part.column(0), v, *centroids.nearest(v)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the exact mean of its vectors, rounded down; one without vectors stays."""
    lists = SortedCentroids(centroids)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for _, v, cluster, _ in _assigned(batches, lists):
            order = np.argsort(cluster, kind="stable")
            own, first, n = np.unique(cluster[order], return_index=True, return_counts=True)
            total[own] += np.add.reduceat(v[order], first, axis=0)
            count[own] += n
        held = np.flatnonzero(count)
        yield pa.record_batch([pa.array(held), pa.array(count[held]), pa.array(total[held].tolist(), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    # one row for each component of each centroid reaches the driver, whatever the number of vectors
    found = (vectors.mapInArrow(sums, "cluster long, n long, sums array<long>").select("cluster", "n", F.posexplode("sums").alias("d", "total"))
             .groupBy("cluster", "d").agg(F.sum(F.col("n").cast("decimal(38,0)")).alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
    out = centroids.copy()
    for r in found.collect():
        out[r.cluster, r.d] = int(r.total) // int(r.n)
    return out


def centroid_clusters(table: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: float = 1024, seed: str = "3:", id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id_col, cluster, distance, cluster_inertia, inertia, centroid array<int>) of every vector that takes part.

    Takes vectors with exactly ``dimensions`` components, none null or non-finite, and
    counts each component x as floor(scale * x), so that all arithmetic is exact.  The
    first centroids are the vectors whose ``seed`` and id have the smallest SHA-256;
    vectors without an id are assigned but never chosen.  Each round assigns every vector
    to its nearest centroid by squared distance (ties: the smaller number), then moves the
    centroids; an empty one stays.  Rounds end early once nothing moves, as no later one
    could change a thing.  ``cluster_inertia`` and ``inertia`` sum the distances of a
    cluster and of all.  Repeated rows count each time; an empty table gives no rows.
    Other columns are ignored.
    """
    spark = table.sparkSession
    vectors = stored(whole_vectors(table, dimensions, scale, id_col, vector_col), "whole-vectors")
    hashed = F.sha2(F.concat(F.lit(seed), F.col("id").cast("string")).cast("binary"), 256)
    first = vectors.where("id is not null").orderBy(hashed, "v").limit(clusters).collect()
    centroids = np.array([r.v for r in first], np.int64).reshape(len(first), dimensions)
    for _ in range(rounds if len(first) else 0):
        before, centroids = centroids, _moved(vectors, centroids)
        if (before == centroids).all():
            break
    lists = SortedCentroids(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _assigned(batches, lists):
            yield pa.record_batch([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    own = "id long, cluster int, distance long"
    assigned = stored(vectors.mapInArrow(assign, own) if len(first) else spark.createDataFrame([], own), "assigned-vectors")
    inertia = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    about = spark.createDataFrame([(c, x, sum(inertia.values()), centroids[c].tolist()) for c, x in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<int>")
    return (assigned.join(F.broadcast(about), "cluster")  # one row for each cluster
            .select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid"))


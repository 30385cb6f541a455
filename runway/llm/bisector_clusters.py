"""Clusters of whole-number vectors around centroids, with exact nearest centroids.

Between two centroids lies a plane of points equally far from both. Which side
a vector is on takes one product with the plane's normal, so the nearest of k
centroids wins a tournament of k - 1 such tests. Normals and thresholds are
whole numbers: no test is ever rounded, and a vector on the plane goes to the
centroid with the smaller number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runway.workspace import cut_lineage

# With smaller components, no product or distance leaves the range of a long.
LARGEST_COMPONENT = 1 << 24


class Bisectors:
    """The planes between all pairs of centroids."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids**2).sum(axis=1)
        self.normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The number of each vector's nearest centroid."""
        best = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[best, rival]) - self.thresholds[best, rival]
            best[side > 0] = rival
        return best

    def distances(self, vectors: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """Squared distance of each vector to its chosen centroid."""
        return ((vectors - self.centroids[chosen]) ** 2).sum(axis=1)


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)


def _cluster_sums(vectors: DataFrame, planes: Bisectors) -> dict[int, tuple[int, list[int]]]:
    """Number of vectors and sum of each component, per cluster that has any."""
    k, width = planes.centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, sums = np.zeros(k, np.int64), np.zeros((k, width), np.int64)
        for batch in batches:
            if batch.num_rows:
                rows = _vectors(batch)
                chosen = planes.nearest(rows)
                sizes += np.bincount(chosen, minlength=k)
                np.add.at(sums, chosen, rows)
        used = np.flatnonzero(sizes)
        lists = pa.array(sums[used].tolist(), pa.list_(pa.int64()))
        yield pa.record_batch([pa.array(used), pa.array(sizes[used]), lists], ["cluster", "size", "sums"])

    parts = vectors.select("vector").mapInArrow(add_up, "cluster long, size long, sums array<long>")
    total = [F.sum(F.col("sums")[i]) for i in range(width)]
    rows = parts.groupBy("cluster").agg(F.sum("size").alias("size"), F.array(*total).alias("sums")).collect()
    return {r.cluster: (r.size, r.sums) for r in rows}


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the ``k`` smallest hashes under ``seed``; equal ids come in order of their vectors."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    drawn = cut_lineage(vectors.select(draw.alias("draw"), "vector").orderBy("draw", "vector").limit(k))
    return np.array([r.vector for r in sorted(drawn.collect())] or np.empty((0, 1)), np.int64)


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, seed: int = 0) -> DataFrame:
    """Assign each vector to one of ``k`` centroids after ``rounds`` rounds of moving these to their cluster's mean.

    ``vectors`` has vec_id and vector, an array of whole numbers of equal
    length. Vectors with a component of ``LARGEST_COMPONENT`` or more in size
    are left out, as their distances may not fit a long. Means are rounded
    down; a centroid without vectors stays where it is; with fewer than ``k``
    vectors, each is a centroid. Returns vec_id, cluster, distance (squared),
    cluster_inertia and inertia (distances summed over the cluster and over
    all) and centroid. Only ``k`` rows per round reach the driver.
    """
    small = F.forall("vector", lambda x: F.abs(x) < LARGEST_COMPONENT)
    rows = cut_lineage(vectors.where(small).select("vec_id", F.col("vector").cast("array<long>").alias("vector")))
    centroids = first_centroids(rows, k, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = centroids.copy()
        for number, (size, sums) in _cluster_sums(rows, Bisectors(centroids)).items():
            centroids[number] = [total // size for total in sums]
    planes = Bisectors(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = _vectors(batch)
                chosen = planes.nearest(found)
                columns = [batch.column("vec_id"), pa.array(chosen, pa.int32()), pa.array(planes.distances(found, chosen))]
                yield pa.record_batch(columns, ["vec_id", "cluster", "distance"])

    schema = T.StructType([rows.schema["vec_id"], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    assigned = cut_lineage(rows.mapInArrow(assign, schema))
    # One row per cluster.
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = vectors.sparkSession.createDataFrame(
        [(n, total, sum(inertia.values()), centroids[n].tolist()) for n, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", *clusters.columns[1:])

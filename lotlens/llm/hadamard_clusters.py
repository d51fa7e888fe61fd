"""K-means over integer vectors, searched coarse to fine.

Every vector is taken through the Walsh-Hadamard transform once. The transform keeps
squared distances (times 64) and gathers what differs most between vectors in few
coefficients, so a few of them already show that most centroids are too far away:
sums of squared differences only grow, and a centroid whose sum exceeds the whole
distance of another is strictly worse. All numbers are integers, so results don't
depend on how the rows are spread.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.llm.integer_vectors import int_lists, integer_vectors, matrix

SIZE = 64
#: Coefficients after which centroids are ruled out.
STEPS = (8, 16, 32, SIZE)
#: Vectors compared at once.
BLOCK = 4096


def _hadamard() -> np.ndarray:
    """The Hadamard matrix with its rows from few sign changes to many."""
    h = np.ones((1, 1), np.int64)
    while len(h) < SIZE:
        h = np.block([[h, h], [h, -h]])
    return h[np.argsort((np.diff(h, axis=1) != 0).sum(axis=1))]


HADAMARD = _hadamard()


class Clusters(NamedTuple):
    """Centroids as vectors and as coefficients."""

    centroids: np.ndarray
    coefficients: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray) -> Clusters:
        return cls(centroids, centroids @ HADAMARD.T)

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the centroid nearest to each row of ``x``
        (coefficients); of equally near ones the first."""
        first = STEPS[0]
        sums = ((x[:, None, :first] - self.coefficients[None, :, :first]) ** 2).sum(axis=2)
        most = ((x - self.coefficients[sums.argmin(axis=1)]) ** 2).sum(axis=1)
        row, cluster = np.nonzero(sums <= most[:, None])
        sums = sums[row, cluster]
        for low, high in zip(STEPS, STEPS[1:], strict=False):
            sums = sums + ((x[row, low:high] - self.coefficients[cluster, low:high]) ** 2).sum(axis=1)
            left = sums <= most[row]
            row, cluster, sums = row[left], cluster[left], sums[left]
        # Rows keep their order, and clusters theirs within a row.
        start = np.searchsorted(row, np.arange(len(x)))
        best = np.minimum.reduceat(sums, start) if len(x) else sums
        at = np.flatnonzero(sums == best[row])
        at = at[np.searchsorted(row[at], np.arange(len(x)))]
        return cluster[at], best // SIZE


def _transform(batches):
    for batch in batches:
        rows, x = integer_vectors(batch.column(1), SIZE)
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), int_lists(x @ HADAMARD.T, pa.int32())], ["id", "x"])


def _blocks(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            yield batch.slice(at, BLOCK)


def _sums(clusters: Clusters):
    def sums(batches):
        count, total = np.zeros(len(clusters.centroids), np.int64), np.zeros_like(clusters.coefficients)
        for batch in _blocks(batches):
            x = matrix(batch.column(1), SIZE)
            cluster, _ = clusters.nearest(x)
            count += np.bincount(cluster, minlength=len(count))
            np.add.at(total, cluster, x)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(count[used]), int_lists(total[used], pa.int64())], ["cluster", "n", "total"])

    return sums


def _assign(clusters: Clusters):
    def assign(batches):
        for batch in _blocks(batches):
            cluster, distance = clusters.nearest(matrix(batch.column(1), SIZE))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    return assign


def _means(kept: DataFrame, clusters: Clusters) -> Clusters:
    """The centroids moved to the floored means of their vectors. At most one row per
    centroid reaches the driver."""
    parts = kept.mapInArrow(_sums(clusters), "cluster int, n bigint, total array<bigint>")
    totals = [F.sum(F.col("total")[k].cast("decimal(20,0)")).alias(f"t{k}") for k in range(SIZE)]
    moved = clusters.centroids.copy()
    for cluster, n, *total in parts.groupBy("cluster").agg(F.sum("n"), *totals).collect():
        # The transform is its own inverse but for the factor 64; Python's integers have no limit.
        sums = HADAMARD.T.astype(object) @ np.array([int(t) for t in total], object) // SIZE
        moved[cluster] = [int(s) // n for s in sums]
    return Clusters.of(moved)


def clustered(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = 40, rounds: int = 5, seed: str = "2",
) -> DataFrame:
    """One row per vector: its id, ``cluster``, squared ``distance`` to the centroid,
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over
    all vectors) and ``centroid_sha256``, a hash of the centroid's components.

    Components count as ``floor(256 * x)``, so distances are integers; beyond 16,384
    they count as that. The first centroids are the vectors with the smallest SHA-256
    of ``seed:id``. A centroid moves to the floored mean of its vectors, or stays if it
    has none. Fewer vectors than ``clusters`` give fewer centroids.

    Left out are vectors that are NULL, don't have 64 components or hold a NULL, NaN or
    infinity. Repeated rows count as often as they occur; NULL ids come last in the order
    that picks the first centroids. Other columns are not read. An empty table gives an empty one.
    """
    spark, kind = vectors.sparkSession, vectors.schema[id_col].dataType.simpleString()
    kept = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("x")).mapInArrow(_transform, f"id {kind}, x array<int>").checkpoint()
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.select("x", place.alias("place")).orderBy(F.col("place").asc_nulls_last(), "x").limit(clusters).collect()
    state = Clusters.of(np.array([r.x for r in first], np.int64).reshape(-1, SIZE) @ HADAMARD // SIZE)
    for _ in range(rounds if first else 0):
        state = _means(kept, state)
    assigned = kept.mapInArrow(_assign(state), f"id {kind}, cluster int, distance bigint").checkpoint()
    inertia = dict(map(tuple, assigned.groupBy("cluster").agg(F.sum("distance")).collect()))
    rows = [
        (k, inertia[k], sum(inertia.values()), hashlib.sha256(",".join(map(str, state.centroids[k].tolist())).encode()).hexdigest()) for k in sorted(inertia)
    ]
    # One row per centroid, so the broadcast is bounded.
    facts = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )

"""k-means in exact integers, with an equal-average equal-variance search for the nearest centroid.

A vector is the sum of its part along the diagonal, whose signed length is its component mean times ``√d``, and of a
rest, whose length is its deviation from that mean. The parts are orthogonal, so for two vectors

    distance² ≥ d · (mean - mean')² + (deviation - deviation')²

Centroids are sorted by mean and scanned outward from the vector's own. The first term only grows on the way, and ends
the scan once it exceeds the best distance so far. Both terms together reject single centroids. Only what is left is
measured, in integers, so the result is that of a full search and the same on any cluster.

An iteration is one pass over the vectors. Each task sends on one sum per cluster, so a large cluster gathers nowhere.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    col,
    concat,
    count,
    floor,
    forall,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    try_sum,
)

from crosswalk.llm.batches import make_list_array, cache_per_worker, make_struct_array
from crosswalk.sources.scratch import stage

# The centroids are collected and broadcast, so together they may have no more components than this.
MAX_CENTROID_CELLS = 1 << 22

# The components that a task searches at a time.
BATCH_CELLS = 1 << 20

# No vector is longer than this, so every squared distance fits 63 bits.
MAX_VECTOR_NORM = 1 << 30

# Far more than double precision can be off in a length up to MAX_LENGTH, so no bound rejects a centroid that ties.
ROUNDING_MARGIN = 1e-3


@dataclass(frozen=True)
class KMeans:
    """How vectors are clustered.

    Attributes:
        dimensions: The components of a usable vector.
        clusters: The number of centroids.
        iterations: How often the centroids are moved at most.
        scale: A component ``x`` becomes the integer ``floor(scale * x)``.
        seed: The first centroids are the vectors with the lowest SHA-256 of ``<seed>:<id>``, in that order.
    """

    dimensions: int
    clusters: int
    iterations: int = 10
    scale: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.dimensions, self.clusters, self.scale) < 1 or self.iterations < 0:
            raise ValueError(
                "Dimensions, clusters and scale must be positive, and iterations not negative"
            )
        if self.clusters * self.dimensions > MAX_CENTROID_CELLS:
            raise ValueError(
                f"The centroids may have {MAX_CENTROID_CELLS} components together"
            )


class ClusteringResult(NamedTuple):
    """The result of ``cluster_vectors``. Distances are squared, and in the units of the integer vectors.

    Attributes:
        members: Per usable row: its id, ``cluster`` and ``distance``, and how many centroids had to be ``measured``.
        clusters: Per ``cluster``: its ``centroid``, ``cluster_size`` and ``cluster_inertia``, the sum of its
            distances, which is null if it exceeds 64 bits.
    """

    members: DataFrame
    clusters: DataFrame


class NearestCentroids(NamedTuple):
    """For each vector: its nearest centroid, the squared distance to it, and how many centroids were measured."""

    cluster: np.ndarray
    distance: np.ndarray
    measured: np.ndarray


class Codebook:
    """Integer centroids, sorted by their component mean."""

    def __init__(self, centroids: np.ndarray) -> None:
        self._numbers = np.argsort(centroids.sum(axis=1), kind="stable").astype(
            np.int32
        )
        self._centroids = centroids[self._numbers]
        self._means, self._deviations = _compute_means_and_deviations(self._centroids)

    def nearest(self, vectors: np.ndarray) -> NearestCentroids:
        """Search for all vectors in step. Of equally near centroids, the one with the lowest number wins."""
        means, deviations = _compute_means_and_deviations(vectors)
        cluster, measured = np.zeros((2, len(vectors)), np.int32)
        distance = np.full(len(vectors), np.iinfo(np.int64).max)
        # The place before the first centroid and the one after the last both read as infinitely far.
        fenced = np.append(self._means, np.inf)
        above = np.searchsorted(self._means, means)
        below, scanning = above - 1, np.arange(len(vectors))
        while len(scanning):
            gap_below, gap_above = (
                np.abs(fenced[side[scanning]] - means[scanning])
                for side in (below, above)
            )
            upward = gap_above < gap_below
            turn, gap = np.where(upward, above[scanning], below[scanning]), np.minimum(
                gap_below, gap_above
            )
            above[scanning] += upward
            below[scanning] -= ~upward

            reach = np.sqrt(distance[scanning]) + ROUNDING_MARGIN
            scanning, turn, gap, reach = (
                values[gap <= reach] for values in (scanning, turn, gap, reach)
            )
            possible = (
                np.hypot(gap, deviations[scanning] - self._deviations[turn]) <= reach
            )

            rows, turn = scanning[possible], turn[possible]
            difference = vectors[rows] - self._centroids[turn]
            exact = np.vecdot(difference, difference)
            number = self._numbers[turn]
            wins = (exact < distance[rows]) | (
                (exact == distance[rows]) & (number < cluster[rows])
            )
            cluster[rows[wins]], distance[rows[wins]] = number[wins], exact[wins]
            measured[rows] += 1
        return NearestCentroids(cluster, distance, measured)


def cluster_vectors(
    rows: DataFrame, kmeans: KMeans, vec_id: str = "vec_id", vector: str = "embedding"
) -> ClusteringResult:
    """Cluster all usable vectors. A centroid moves to the floor of its vectors' mean, or stays if it has none.

    A vector that is null, has another length, or has a null or non-finite component is left out. Repeated rows count
    separately. As first centroids, null ids come last and equal ids go by their vectors. With fewer vectors than
    clusters there is one centroid for each, and an empty table gives no rows. Other columns are not read.

    Raises:
        ValueError: At this scale, a component is too large for distances in 64 bits.
    """
    finite = forall(vector, lambda value: F.abs(value.cast("double")) < float("inf"))
    scaled = transform(vector, lambda value: floor(value.cast("double") * kmeans.scale))
    usable = rows.filter(finite & (size(vector) == kmeans.dimensions))
    points = stage(usable.select(col(vec_id).alias("id"), scaled.alias("point")))
    _validate_component_range(points, kmeans)

    centroids = _init_centroids(points, kmeans)
    for _ in range(kmeans.iterations):
        centroids, earlier = _update_centroids(points, centroids), centroids
        if np.array_equal(centroids, earlier):
            break

    members = stage(_assign_clusters(points, centroids))
    totals = members.groupBy("cluster").agg(
        count("*").alias("size"), try_sum("distance").alias("inertia")
    )
    listed = pa.table(
        {
            "cluster": np.arange(len(centroids), dtype=np.int32),
            "centroid": _matrix_to_list_array(centroids),
        }
    )
    clusters = (
        rows.sparkSession.createDataFrame(listed)
        .join(totals, "cluster", "left")
        .selectExpr(
            "cluster",
            "centroid",
            "coalesce(size, 0) AS cluster_size",
            "IF(size IS NULL, 0, inertia) AS cluster_inertia",
        )
    )
    return ClusteringResult(members.withColumnRenamed("id", vec_id), clusters)


def _compute_means_and_deviations(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far each vector reaches along the diagonal, and how far it is from it."""
    sums = vectors.sum(axis=1)
    dimensions = vectors.shape[1]
    return sums / math.sqrt(dimensions), np.linalg.norm(
        vectors - sums[:, None] / dimensions, axis=1
    )


def _validate_component_range(points: DataFrame, kmeans: KMeans) -> None:
    extremes = points.agg(F.min(array_min("point")), F.max(array_max("point"))).first()
    if any(
        (value or 0) ** 2 * kmeans.dimensions > MAX_VECTOR_NORM**2 for value in extremes
    ):
        raise ValueError(
            f"A component is too large for exact distances at a scale of {kmeans.scale}"
        )


def _init_centroids(points: DataFrame, kmeans: KMeans) -> np.ndarray:
    turn = sha2(concat(lit(f"{kmeans.seed}:"), col("id").cast("string")), 256)
    chosen = (
        points.orderBy(turn.asc_nulls_last(), "point").limit(kmeans.clusters).collect()
    )
    return np.array([row.point for row in chosen], np.int64).reshape(
        -1, kmeans.dimensions
    )


def _to_matrix_chunks(points: pa.Array, dimensions: int) -> list[np.ndarray]:
    values = points.flatten().to_numpy()
    return np.array_split(
        values.reshape(-1, dimensions), 1 + len(values) // BATCH_CELLS
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return make_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _update_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one iteration."""
    codebook, (clusters, dimensions) = (
        cache_per_worker(points.sparkSession, Codebook, centroids),
        centroids.shape,
    )

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts the vectors.
        sums = np.zeros((clusters, dimensions + 1), np.int64)
        for batch in batches:
            for vectors in _to_matrix_chunks(batch["point"], dimensions):
                np.add.at(
                    sums,
                    codebook().nearest(vectors).cluster,
                    np.insert(vectors, dimensions, 1, axis=1),
                )
        used = np.flatnonzero(sums[:, -1])
        yield pa.record_batch(
            {"cluster": used, "sums": _matrix_to_list_array(sums[used])}
        )

    partial_sums = points.select("point").mapInArrow(
        add_up, "cluster long, sums array<long>"
    )
    cells = (
        partial_sums.select("cluster", posexplode("sums"))
        .groupBy("cluster", "pos")
        .sum("col")
        .toArrow()
    )
    cluster, position, total = (column.to_numpy() for column in cells.columns)
    totals = np.zeros((clusters, dimensions + 1), np.int64)
    totals[cluster, position] = total
    counts = totals[:, -1:]
    return np.where(counts > 0, totals[:, :-1] // np.maximum(counts, 1), centroids)


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    codebook = cache_per_worker(points.sparkSession, Codebook, centroids)
    dimensions = centroids.shape[1]

    def assign(listed: pa.Array) -> pa.Array:
        found = (
            codebook().nearest(vectors)
            for vectors in _to_matrix_chunks(listed, dimensions)
        )
        return pa.concat_arrays(
            [make_struct_array(**nearest._asdict()) for nearest in found]
        )

    nearest = arrow_udf(assign, "cluster int, distance long, measured int")
    return points.select("id", nearest("point").alias("nearest")).select(
        "id", "nearest.*"
    )

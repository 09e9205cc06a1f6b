"""Test k-means clustering against a brute-force reference implementation."""

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crosswalk.llm.clustering import Codebook, KMeans, cluster_vectors
from crosswalk.llm.queries import KMEANS_CONFIG, embedding_clusters
from tests.llm.corpus import collect_rows


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(rows, config):
    """Return (ID, cluster, squared distance) for each valid row, along with the centroids."""
    points = [
        (vec_id, [math.floor(config.scale * value) for value in vector])
        for vec_id, vector in rows
        if vector
        and len(vector) == config.dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    sorted_points = sorted(
        points,
        key=lambda row: (row[0] is None, sha256(f"{config.seed}:{row[0]}"), row[1]),
    )
    centroids = [point for _, point in sorted_points[: config.clusters]]

    def find_nearest_centroid(point):
        distances = [
            sum((x - y) ** 2 for x, y in zip(point, centroid)) for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(config.iterations):
        assignments = [find_nearest_centroid(point)[0] for _, point in points]
        for cluster_id in set(assignments):
            members = [
                point
                for (_, point), cluster in zip(points, assignments)
                if cluster == cluster_id
            ]
            centroids[cluster_id] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return [
        (vec_id, *find_nearest_centroid(point)) for vec_id, point in points
    ], centroids


def create_vectors_df(spark, rows):
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = [row[1] for row in rows]
    conflicting_columns = {
        name: pa.array(["x"] * len(rows), pa.string())
        for name in ["id", "point", "cluster", "distance"]
    }
    table = pa.table(
        {
            "vec_id": ids,
            "embedding": pa.array(vectors, pa.list_(pa.float64())),
            **conflicting_columns,
        }
    )
    return spark.createDataFrame(table).coalesce(3)


def assert_matches_reference(spark, rows, config):
    assignments_df, clusters_df = cluster_vectors(
        create_vectors_df(spark, rows), config
    )
    expected, centroids = reference_kmeans(rows, config)
    assert Counter(map(tuple, assignments_df.drop("measured").collect())) == Counter(
        expected
    )
    distances_by_cluster = [
        [distance for _, cluster, distance in expected if cluster == i]
        for i in range(len(centroids))
    ]
    cluster_stats = [
        (i, centroids[i], len(distances), sum(distances))
        for i, distances in enumerate(distances_by_cluster)
    ]
    assert sorted(map(tuple, clusters_df.collect())) == cluster_stats
    return cluster_stats


@settings(deadline=None, max_examples=300)
@given(
    st.integers(0, 2**32),
    st.integers(1, 6),
    st.integers(1, 12),
    st.sampled_from([1, 3, 1000]),
    st.booleans(),
)
def test_nearest_centroid_matches_brute_force_with_ties_and_large_offsets(
    seed, dimensions, num_clusters, extent, use_offset
):
    rng = np.random.default_rng(seed)
    offset = use_offset * 2**28
    centroids, points = (
        rng.integers(-extent, extent + 1, (size, dimensions)) + offset
        for size in (num_clusters, 50)
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    result = Codebook(centroids).nearest(points)
    assert result.cluster.tolist() == distances.argmin(axis=1).tolist()
    assert result.distance.tolist() == distances.min(axis=1).tolist()


def test_mean_bound_stops_scan_and_deviation_bound_prunes_centroid():
    far_mean = [500, 500]
    far_deviation = [100, -99]
    mirrored = [-10, 10]
    nearest = [10, -9]
    result = Codebook(np.array([far_mean, far_deviation, mirrored, nearest])).nearest(
        np.array([[10, -10]])
    )
    assert (result.cluster[0], result.distance[0], result.measured[0]) == (3, 1, 2)


def test_handles_invalid_vectors_null_ids_duplicates_and_negative_means(spark):
    valid_rows = [
        (i, list(values))
        for i, values in enumerate(np.random.default_rng(0).normal(-0.2, 1, (60, 3)))
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 4,
        [1.0, None, 1.0],
        [math.nan, 0.0, 0.0],
        [0.0, -math.inf, 0.0],
    ]
    edge_case_rows = [
        valid_rows[0],
        valid_rows[0],
        (None, [0.0, 0.0, 0.0]),
        (1, [-1e-9, 9.0, 9.0]),
    ]
    assert_matches_reference(
        spark,
        [*valid_rows, *((99, vector) for vector in invalid_vectors), *edge_case_rows],
        KMeans(3, 4, 3, scale=16),
    )


def test_duplicate_centroid_has_no_members_and_cluster_count_is_capped_by_input_size(
    spark,
):
    cluster_stats = assert_matches_reference(
        spark, [(1, [1.0]), (2, [1.0]), (None, [5.0])], KMeans(1, 8)
    )
    assert cluster_stats == [(0, [1024], 2, 0), (1, [1024], 0, 0), (2, [5120], 1, 0)]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_returns_no_clusters_without_valid_vectors(spark, rows):
    assert assert_matches_reference(spark, rows, KMeans(2, 3)) == []


def test_rejects_vector_too_large_for_exact_distances(spark):
    with pytest.raises(ValueError, match="too large"):
        cluster_vectors(
            create_vectors_df(spark, [(1, [0.0]), (2, [-1e30])]), KMeans(1, 1)
        )


def test_sample_matches_reference(spark, sample):
    rows = pq.read_table(f"{sample}/embeddings.parquet").to_pylist()
    assignments, centroids = reference_kmeans(
        [(row["vec_id"], row["embedding"]) for row in rows], KMEANS_CONFIG
    )
    inertia = [
        sum(distance for _, cluster, distance in assignments if cluster == cluster_id)
        for cluster_id in range(8)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*row, inertia[row[1]], sum(inertia), digests[row[1]]) for row in assignments
    ]
    assert sorted(
        tuple(row.values()) for row in collect_rows(embedding_clusters(spark, sample))
    ) == sorted(expected)

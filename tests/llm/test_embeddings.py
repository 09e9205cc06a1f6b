"""Test quantised similarity search against double-precision pairwise cosine similarity."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from crosswalk.llm.cells import CellCentroids
from crosswalk.llm.embeddings import quantised, group_similar_vectors
from crosswalk.llm.queries import embedding_components
from crosswalk.specs import build_spec_sql
from tests.llm.corpus import reference_connected_components, collect_rows
from tests.support.tables import assert_same_rows, run_sql


def create_embeddings_df(spark, vectors, ids=None, **extra_columns):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    vectors = pa.array(vectors, pa.list_(pa.float64()))
    return spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": vectors, **extra_columns})
    )


def test_quantisation_error_equals_residual_norm():
    vectors = np.random.default_rng(0).standard_cauchy((50, 24))
    for vector, encoded in zip(
        vectors, quantised(pa.array(vectors.tolist())).to_pylist(), strict=True
    ):
        residual = vector / np.linalg.norm(vector) - encoded["scale"] * np.frombuffer(
            encoded["codes"], np.int8
        )
        assert np.linalg.norm(residual) == pytest.approx(encoded["error"])


@pytest.mark.parametrize(
    ("length", "noise", "block_rows"),
    [(16, 0.45, 8192), (64, 0.37, 70), (1100, 0.35, 200)],
)
def test_components_match_brute_force_near_threshold(spark, length, noise, block_rows):
    rng = np.random.default_rng(length)
    vectors = rng.normal(size=(12, length))[rng.integers(12, size=500)] + rng.normal(
        0, noise, (500, length)
    )
    vectors[400:] = vectors[rng.integers(3, size=100)]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    assert np.sum(np.abs(cosines - 0.9) < 0.002) > 50
    actual = collect_rows(
        group_similar_vectors(
            create_embeddings_df(spark, vectors.tolist()), block_rows=block_rows
        ).orderBy("vec_id")
    )
    assert [row["n_links"] for row in actual] == (
        (cosines >= 0.9).sum(axis=1) - 1
    ).tolist()
    assert [row["component_id"] for row in actual] == reference_connected_components(
        500, np.argwhere(cosines >= 0.9)
    )


@pytest.mark.parametrize("block_rows", [1, 100])
def test_handles_invalid_vectors_null_ids_duplicates_and_similarity_at_threshold(
    spark, block_rows
):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, None],
        [1, float("nan")],
        [1, float("inf")],
    ]
    valid_vectors = [
        [1, 0],
        [1, 0],
        [1e300, 0],
        [1e-300, 0],
        [3, 4],
        [-1, 0],
        [1, 0, 0],
    ]
    ids = [*range(8), 10, 10, 11, None, 12, 13, 14]
    embeddings_df = create_embeddings_df(
        spark, invalid_vectors + valid_vectors, ids, node=ids, vector=ids, kept=ids
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(8), 13, 14]]
    expected += [
        (10, 4, 10, True),
        (10, 4, 10, True),
        (11, 4, 10, False),
        (None, 4, 10, False),
        (12, 4, 10, False),
    ]
    assert Counter(
        map(
            tuple,
            group_similar_vectors(embeddings_df, 0.6, block_rows=block_rows).collect(),
        )
    ) == Counter(expected)


@pytest.mark.parametrize("block_rows", [7, 100])
def test_pairs_within_quantisation_error_are_verified_in_full_precision(
    spark, block_rows
):
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(41, 41)))[0]
    cosines = 0.9 + 1e-10 * (-1) ** np.arange(40)[:, None]
    vectors = np.vstack(
        [basis[0], cosines * basis[0] + np.sqrt(1 - cosines**2) * basis[1:]]
    )
    actual = collect_rows(
        group_similar_vectors(
            create_embeddings_df(spark, vectors.tolist()), block_rows=block_rows
        ).orderBy("vec_id")
    )
    assert [row["n_links"] for row in actual] == [20, *[1, 0] * 20]
    assert [row["kept"] for row in actual] == [True, *[False, True] * 20]


def generate_similar_pairs(num_pairs, cosine, dimensions=64):
    """Generate evenly distributed unit vectors, each paired with one at exactly the given cosine similarity."""
    rng = np.random.default_rng(num_pairs)
    base, orthogonal = (
        np.linalg.qr(rng.normal(size=(num_pairs, dimensions, 2)))[0][..., column]
        for column in (0, 1)
    )
    orthogonal -= np.vecdot(orthogonal, base)[:, None] * base
    return base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


@pytest.mark.parametrize(("cells", "visits"), [(16, 6), (256, 12), (4096, 24)])
def test_recall_at_threshold_holds_as_probes_scale_with_fourth_root_of_cell_count(
    cells, visits
):
    def encode_vectors(vectors):
        return quantised(pa.array(vectors.tolist())).field("codes")

    centroids = CellCentroids(
        encode_vectors(np.random.default_rng(0).normal(size=(cells, 64))), reach=3
    )
    left_probes, right_probes = (
        centroids.nearest(encode_vectors(side)).to_pylist()
        for side in generate_similar_pairs(2000, 0.9)
    )
    assert {len(probed_cells) for probed_cells in left_probes} == {visits}
    assert (
        np.mean(
            [
                a[0] in b or b[0] in a
                for a, b in zip(left_probes, right_probes, strict=True)
            ]
        )
        > 0.98
    )


@pytest.mark.parametrize(("cell_rows", "least_recall"), [(12, 0.98), (None, 1)])
def test_recall_against_brute_force_with_skewed_cell(spark, cell_rows, least_recall):
    dense_cluster = np.random.default_rng(0).normal(1, 0.3, (300, 64))
    vectors = np.vstack(
        [
            *generate_similar_pairs(600, 0.9001),
            *generate_similar_pairs(100, 0.8999),
            dense_cluster,
        ]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1
    result_df = group_similar_vectors(
        create_embeddings_df(spark, vectors.tolist()),
        block_rows=200,
        cell_rows=cell_rows,
    )
    link_counts = np.array(
        [row["n_links"] for row in collect_rows(result_df.orderBy("vec_id"))]
    )
    assert (link_counts <= expected).all()
    assert (
        min(link_counts[:1200].mean(), link_counts[1400:].sum() / expected[1400:].sum())
        >= least_recall
    )


def test_default_search_finds_all_pairs_at_threshold_in_large_input(spark):
    num_pairs = 20_000
    result = (
        group_similar_vectors(
            create_embeddings_df(
                spark, np.vstack(generate_similar_pairs(num_pairs, 0.9001)).tolist()
            )
        )
        .toArrow()
        .sort_by("vec_id")
    )
    assert Counter(result["n_links"].to_pylist()) == {1: 2 * num_pairs}
    assert result["component_id"].to_pylist() == [*range(num_pairs)] * 2


def test_negative_zero_equals_zero_and_zero_padded_vector_is_distinct(spark):
    vectors = [[1.0, -0.0], [1.0, 0.0], [1.0, 0.0, 0.0], [-0.0, 1.0]]
    actual = (
        group_similar_vectors(create_embeddings_df(spark, vectors))
        .orderBy("vec_id")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
        (3, 0, 3, True),
    ]


def test_empty_table(spark):
    assert collect_rows(group_similar_vectors(create_embeddings_df(spark, []))) == []


def test_sample_matches_reference_sql(spark, sample):
    assert_same_rows(
        embedding_components(spark, sample),
        run_sql(sample, build_spec_sql("embedding_components")),
    )

"""An inverted file (IVF) index that avoids all-pairs comparison in vector similarity search.

Vectors are partitioned by direction into *cells* around sampled centroids. Each vector is assigned to the cell of its
nearest centroid and probes the nearest few cells. Two vectors are compared if one probes the other's cell, which is
almost always true of similar vectors. The probe count grows with the fourth root of the cell count to keep recall
stable: for uniformly distributed directions, recall is at least 98% at a cosine similarity of 0.9.

Centroids are separated by at least twice the maximum angle between two matching vectors. Otherwise a large group of
similar vectors would be split across many cells, and most of its pairs would never be compared.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, octet_length, xxhash64

from crosswalk.llm.batches import (
    make_list_array,
    sizes_to_offsets,
    cache_per_worker,
    get_byte_buffers,
)

# Target number of distinct vectors per cell.
CELL_ROWS = 1024

# Caps the total size of the centroids, which are collected and broadcast. Beyond this limit, cells grow instead.
MAX_CENTROID_BYTES = 16 << 20

# Approximate number of vector-centroid dot products held in memory at a time.
DOT_PRODUCTS_PER_CHUNK = 1 << 20


class CellCentroids:
    """Cell centroids, built from int8 codes and indexed separately for each vector dimension."""

    def __init__(self, codes: pa.Array, reach: float) -> None:
        self._visits = max(1, math.ceil(reach * len(codes) ** 0.25))
        self._directions = {}
        for _, matrix in _group_by_dimension(codes):
            self._directions[matrix.shape[1]] = matrix.T / np.linalg.norm(
                matrix, axis=1
            )

    def nearest(self, codes: pa.Array) -> pa.Array:
        """Return the cells each vector probes, nearest first. A dimension with no centroids uses only cell 0."""
        cells = np.full((len(codes), self._visits), -1, np.int32)
        for indices, matrix in _group_by_dimension(codes):
            centroids = self._directions.get(matrix.shape[1], matrix[:1].T)
            n_probes = min(self._visits, centroids.shape[1])
            chunk_size = max(1, DOT_PRODUCTS_PER_CHUNK // centroids.shape[1])
            for start in range(0, len(indices), chunk_size):
                distances = -(matrix[start : start + chunk_size] @ centroids)
                nearest_cells = np.argpartition(distances, n_probes - 1)[:, :n_probes]
                sort_order = np.argsort(np.take_along_axis(distances, nearest_cells, 1))
                cells[indices[start : start + chunk_size], :n_probes] = (
                    np.take_along_axis(nearest_cells, sort_order, 1)
                )
        return make_list_array(
            cells[cells >= 0], sizes_to_offsets((cells >= 0).sum(axis=1))
        )


def get_probe_cells(
    quantized_df: DataFrame, threshold: float, rows_per_cell: int, reach: float
) -> Column:
    """Apply ``CellCentroids.nearest`` to ``codes``, hash-sampling one in ``rows_per_cell`` rows as centroids."""
    n_rows, max_dimension = quantized_df.agg(
        count("*"), F.max(octet_length("codes"))
    ).first()
    sample_size = min(
        1 + n_rows // rows_per_cell, MAX_CENTROID_BYTES // (max_dimension or 1)
    )
    sample = (
        quantized_df.select("codes")
        .orderBy(xxhash64("codes"))
        .limit(sample_size)
        .toArrow()["codes"]
        .combine_chunks()
    )
    get_centroids = cache_per_worker(
        quantized_df.sparkSession,
        CellCentroids,
        _drop_similar_vectors(sample, 2 * threshold**2 - 1),
        reach,
    )

    def find_nearest_cells(codes: pa.Array) -> pa.Array:
        return get_centroids().nearest(codes)

    return arrow_udf(find_nearest_cells, "array<int>")("codes")


def _drop_similar_vectors(codes: pa.Array, threshold: float) -> pa.Array:
    """Keep only vectors whose cosine similarity to every earlier vector is below ``threshold``."""
    keep_mask = np.ones(len(codes), bool)
    for indices, matrix in _group_by_dimension(codes):
        unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        chunk_size = 1 + DOT_PRODUCTS_PER_CHUNK // len(indices)
        for start in range(0, len(indices), chunk_size):
            is_similar = (
                unit_vectors[start : start + chunk_size]
                @ unit_vectors[: start + chunk_size].T
                >= threshold
            )
            keep_mask[indices[start : start + chunk_size]] = ~np.tril(
                is_similar, start - 1
            ).any(axis=1)
    return codes.filter(keep_mask)


def _group_by_dimension(codes: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension, returning each group's row indices and code matrix."""
    lengths = np.diff(get_byte_buffers(codes)[1])
    groups = (np.flatnonzero(lengths == length) for length in np.unique(lengths))
    matrices = (
        (
            indices,
            get_byte_buffers(codes.take(indices))[0]
            .view(np.int8)
            .reshape(len(indices), -1),
        )
        for indices in groups
    )
    return [(indices, matrix.astype(np.float32)) for indices, matrix in matrices]

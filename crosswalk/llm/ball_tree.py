"""A ball tree for exact maximum inner product search over sparse vectors of positive integers.

Each node stores the centroid ``c`` of its rows and a radius ``r``. For any row ``x`` in the node and any query ``q``,

    q · x = q · c + q · (x - c) ≤ q · c + |q| r

Sparsity tightens both norms. Rows are zero wherever the centroid is, so ``|q|`` includes only the centroid's nonzero
columns. Queries are non-negative, so ``r`` includes only the columns where a row exceeds the centroid.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from crosswalk.llm.batches import sizes_to_offsets, ranges, sum_segments

# Relative margin for rounding error. Bounds are sums of positive doubles, so this is safe even with a billion terms.
ROUNDING_MARGIN = 1e-6

# Number of iterations used to refine a node's split direction from the resulting halves.
SPLIT_STEPS = 3


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in compressed sparse row (CSR) format.

    Row ``i`` spans ``offsets[i]:offsets[i + 1]`` in ``columns`` and ``values``. Columns are unique within a row.
    """

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, rows: np.ndarray) -> SparseRows:
        """Select rows by index, in the order given."""
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        indices = ranges(self.offsets[rows], sizes)
        return SparseRows(
            sizes_to_offsets(sizes), self.columns[indices], self.values[indices]
        )

    def per_cell(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each per-row value once for every stored entry in that row."""
        return np.repeat(row_values, np.diff(self.offsets))


class BallTree:
    """A balanced binary tree in which node ``n`` has children ``2n`` and ``2n + 1``.

    Args:
        rows: Vectors to index; must contain at least one row.
        width: Number of columns.
        leaf_rows: Maximum number of rows per leaf; must be at least 2.

    Attributes:
        scored: Total number of query-row inner products computed across all searches.
    """

    def __init__(self, rows: SparseRows, width: int, leaf_rows: int) -> None:
        self.scored = 0
        self._width = width
        self._first_leaf = 2 ** max(0, math.ceil(math.log2(len(rows) / leaf_rows)))
        self._radii = np.zeros(2 * self._first_leaf)
        self._leaves = np.full((self._first_leaf, leaf_rows), -1)
        self._grow(
            SparseRows(rows.offsets, rows.columns, rows.values.astype(np.float64))
        )

        leaves, slots = np.nonzero(self._leaves >= 0)
        leaf_points = rows.take(self._leaves[leaves, slots])
        keys = (
            leaf_points.per_cell(leaves + self._first_leaf) * self._width
            + leaf_points.columns
        )
        order = np.argsort(keys)
        self._places = leaf_points.per_cell(slots)[order]
        self._values = leaf_points.values[order]
        # Inverted index from each leaf centroid entry to the entries of that leaf's rows in the same column.
        self._postings = np.searchsorted(keys[order], self._keys)

    def search(
        self, queries: SparseRows, top_scores: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield candidate (query, row, score) arrays covering each query's positive top-k inner products, with ties.

        ``top_scores`` holds each query's highest scores so far in ascending order, or zeros, and is updated in place.
        All queries run a best-first search in lockstep: each expands the node with the highest upper bound, and stops
        when that bound falls below its k-th best score.
        """
        active = np.arange(len(queries))
        frontier = np.zeros((len(queries), len(self._radii)))
        frontier[:, 1] = self.bounds(queries, np.ones(len(queries), np.int64))
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            should_expand = frontier[active, nodes] >= np.maximum(
                top_scores[active, 0], 1
            )
            active = active[should_expand]
            nodes = nodes[should_expand]
            frontier[active, nodes] = 0
            is_leaf = nodes >= self._first_leaf

            query_ids = np.repeat(active[~is_leaf], 2)
            children = (2 * nodes[~is_leaf, None] + [0, 1]).ravel()
            frontier[query_ids, children] = self.bounds(
                queries.take(query_ids), children
            )

            query_ids = active[is_leaf]
            leaves = nodes[is_leaf]
            scores = self._products(queries.take(query_ids), leaves)
            rows = self._leaves[leaves - self._first_leaf]
            self.scored += np.count_nonzero(rows >= 0)
            top_scores[query_ids] = np.sort(np.hstack([top_scores[query_ids], scores]))[
                :, -top_scores.shape[1] :
            ]
            hits = np.nonzero(scores >= np.maximum(top_scores[query_ids, :1], 1))
            yield query_ids[hits[0]], rows[hits], scores[hits]

    def bounds(self, queries: SparseRows, nodes: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's inner product with any row in the corresponding node."""
        query_ids, entry_ids, weights = self._match(queries, nodes)
        centroid_scores = np.bincount(
            query_ids, weights * self._centroids[entry_ids], len(queries)
        )
        query_norms = np.sqrt(
            np.bincount(query_ids, np.square(weights, dtype=np.float64), len(queries))
        )
        return (centroid_scores + query_norms * self._radii[nodes]) * (
            1 + ROUNDING_MARGIN
        )

    def _grow(self, points: SparseRows) -> None:
        """Compute each node's centroid and radius, and assign rows to leaves."""
        rows_by_node = {1: np.arange(len(points))}
        keys = []
        centroids = []
        for node in range(1, len(self._radii)):
            rows = rows_by_node.pop(node)
            subset = points.take(rows)
            centroid = np.bincount(subset.columns, subset.values, self._width) / len(
                rows
            )
            sq_excess = sum_segments(
                np.maximum(subset.values - centroid[subset.columns], 0) ** 2,
                subset.offsets,
            )
            self._radii[node] = math.sqrt(sq_excess.max())
            keys.append(node * self._width + np.flatnonzero(centroid))
            centroids.append(centroid[centroid != 0])
            if node < self._first_leaf:
                split_mask = _compute_split_mask(subset, centroid, sq_excess.argmax())
                rows_by_node[2 * node], rows_by_node[2 * node + 1] = (
                    rows[~split_mask],
                    rows[split_mask],
                )
            else:
                self._leaves[node - self._first_leaf, : len(rows)] = rows
        # Append a sentinel key larger than all others so lookups always return a valid index.
        self._keys, self._centroids = np.concatenate(
            [*keys, [np.iinfo(np.int64).max]]
        ), np.concatenate(centroids)

    def _match(
        self, queries: SparseRows, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, centroid entry index and query value for each column a query shares with its node."""
        keys = queries.per_cell(nodes) * self._width + queries.columns
        entry_ids = np.searchsorted(self._keys, keys)
        is_match = self._keys[entry_ids] == keys
        return (
            queries.per_cell(np.arange(len(queries)))[is_match],
            entry_ids[is_match],
            queries.values[is_match],
        )

    def _products(self, queries: SparseRows, leaves: np.ndarray) -> np.ndarray:
        """Compute each query's exact inner products with the rows in the corresponding leaf."""
        query_ids, entry_ids, weights = self._match(queries, leaves)
        postings = SparseRows(self._postings, self._places, self._values).take(
            entry_ids
        )
        scores = np.zeros((len(queries), self._leaves.shape[1]), np.int64)
        flat_indices = postings.per_cell(query_ids * scores.shape[1]) + postings.columns
        np.add.at(
            scores.ravel(), flat_indices, postings.per_cell(weights) * postings.values
        )
        return scores


def _compute_split_mask(
    rows: SparseRows, centroid: np.ndarray, farthest_row: int
) -> np.ndarray:
    """Return a mask selecting the half of the rows in the direction from the centroid to the farthest row."""
    mask = np.arange(len(rows)) == farthest_row
    for _ in range(SPLIT_STEPS):
        pivot = (
            np.bincount(rows.columns, rows.values * rows.per_cell(mask), len(centroid))
            / mask.sum()
        )
        order = np.argsort(
            sum_segments(rows.values * (pivot - centroid)[rows.columns], rows.offsets),
            kind="stable",
        )
        mask[order] = np.arange(len(rows)) >= len(rows) // 2
    return mask

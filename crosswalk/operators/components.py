"""Connected components of items linked, directly or transitively, by shared values.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020): each node merges into its lowest-ranked neighbour under a random ordering. The number of
iterations is logarithmic in the graph size, even for one long chain. Before each iteration, every task
contracts the edges in its own partition, which eliminates most of the iterations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from crosswalk.operators.joins import join_skewed
from crosswalk.sources.scratch import stage

# Number of Arrow batches of edges that a task contracts at a time, which bounds its memory use.
BATCHES_PER_CHUNK = 200

# Target partition size when coalescing edges. Larger partitions make local contraction more effective.
EDGES_PER_TASK = 1_000_000

Batches = Iterator[pa.RecordBatch]


def group_by_shared_values(
    items: DataFrame, item_values: DataFrame, id_col: str, value_col: str
) -> DataFrame:
    """Group items that are linked by a shared value, directly or transitively.

    Args:
        items: One row per item, with its bigint id in ``id_col``.
        item_values: Rows associating these items with their values in ``value_col``.

    Returns:
        One row per item, with ``group_id`` (the group's lowest id) and the group's ``item_count`` and ``value_count``.
    """
    hubs = stage(
        item_values.groupBy(value_col).agg(
            F.min(id_col).alias("hub"), F.max(id_col).alias("highest")
        )
    )
    # Link each item only to the lowest id with the same value, so k items produce k - 1 edges, not all pairs.
    hub_edges = join_skewed(
        item_values, hubs.filter(col("hub") < col("highest")), [value_col]
    )
    components = connected_components(
        hub_edges.select(col("hub").alias("a"), col(id_col).alias("b")).filter("a <> b")
    )

    members = _with_component_id(items.select(id_col), id_col, components)
    value_counts = hubs.groupBy(col("hub").alias(id_col)).count()
    component_stats = (
        members.join(value_counts, id_col, "left")
        .groupBy("component")
        .agg(
            F.min(id_col).alias("group_id"),
            F.count("*").alias("item_count"),
            coalesce(F.sum("count"), lit(0)).alias("value_count"),
        )
    )
    return join_skewed(members, component_stats, ["component"]).drop("component")


def _with_component_id(
    df: DataFrame, node_col: str, components: DataFrame
) -> DataFrame:
    """Add the ``component`` of each row's node. An isolated node forms its own component."""
    joined = join_skewed(
        df, components.withColumnRenamed("node", node_col), [node_col], "left"
    )
    return joined.withColumn("component", coalesce("component", node_col))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every endpoint of the bigint edges ``(a, b)``.

    Each component is identified by an arbitrary one of its nodes.
    """
    merge_history = []
    for seed in count():
        edges = stage(edges.distinct())
        edges = edges.coalesce(1 + edges.count() // EDGES_PER_TASK)
        ranked_edges = edges.select(
            "a", "b", *(xxhash64(endpoint, lit(seed)) for endpoint in "ab")
        )
        star_edges = stage(
            ranked_edges.mapInArrow(
                _make_edge_contractor(BATCHES_PER_CHUNK), "node long, root long"
            )
        )
        node_roots = star_edges.groupBy("node").agg(
            min_by("root", xxhash64("root", lit(seed))).alias("into"),
            (F.min("root") < F.max("root")).alias("disputed"),
        )
        if node_roots.filter("disputed").isEmpty():
            break
        node_roots = stage(node_roots.drop("disputed"))
        merge_history.append(node_roots)
        partly_relabeled = (
            join_skewed(star_edges, node_roots, ["node"])
            .selectExpr("into AS a", "root AS node")
            .distinct()
        )
        edges = (
            join_skewed(partly_relabeled, node_roots, ["node"])
            .selectExpr("a", "into AS b")
            .filter("a <> b")
        )

    components = node_roots.select("node", col("into").alias("component"))
    for previous_roots in reversed(merge_history):
        components = _with_component_id(previous_roots, "into", components).select(
            "node", "component"
        )
    return stage(components) if merge_history else components


def _make_edge_contractor(batches_per_chunk: int) -> Callable[[Batches], Batches]:
    """Build a ``mapInArrow`` function that contracts edges ``(a, b, a_rank, b_rank)`` to star edges ``(node, root)``.

    The root is the lowest-ranked node reachable within the chunk. The function is a closure so that it is
    serialized by value and runs on executors that do not have this package installed.
    """

    def find_roots(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
        parent = np.arange(num_nodes)
        while len(left):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            roots_differ = parent[left] != parent[right]
            left = parent[left[roots_differ]]
            right = parent[right[roots_differ]]
        return parent

    def contract_edges(batches: Batches) -> Batches:
        while chunk := list(islice(batches, batches_per_chunk)):
            a, b, a_rank, b_rank = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            nodes, first_indices, endpoints = np.unique(
                np.concatenate([a, b]), return_index=True, return_inverse=True
            )
            rank_order = np.argsort(np.concatenate([a_rank, b_rank])[first_indices])
            nodes = nodes[rank_order]
            endpoints = np.argsort(rank_order)[endpoints]
            roots = nodes[
                find_roots(endpoints[: len(a)], endpoints[len(a) :], len(nodes))
            ]
            yield pa.record_batch({"node": nodes, "root": roots})

    return contract_edges

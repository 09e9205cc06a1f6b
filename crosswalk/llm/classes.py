"""Shared near-duplicate detection steps: collapse exact duplicates into nodes, then find connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from crosswalk.operators.components import connected_components
from crosswalk.operators.joins import join_skewed
from crosswalk.sources.scratch import stage


def collapse_exact_duplicates(df: DataFrame, content_col: str) -> DataFrame:
    """Return one ``node`` per distinct ``content_col`` value, with its row count ``copies`` and minimum ``id``.

    All other columns must be functionally dependent on the content. The result is staged to keep node ids stable.
    """
    other_aggs = (
        first(name).alias(name)
        for name in df.columns
        if name not in ("id", content_col)
    )
    nodes_df = df.groupBy(content_col).agg(
        F.min("id").alias("id"), count("*").alias("copies"), *other_aggs
    )
    return stage(nodes_df.withColumn("node", monotonically_increasing_id()))


def add_connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add the ``class_id``, ``class_size`` and ``leader`` of each node's connected component, given edges ``(a, b)``.

    ``class_id`` is the component's minimum id, ``class_size`` includes exact duplicates, and ``leader`` is the node
    with the minimum id.
    """
    members_df = nodes_df.join(connected_components(edges_df), "node", "left")
    members_df = members_df.withColumn("component", coalesce("component", "node"))
    sort_key = struct(
        col("id").isNull(), "id", xxhash64(*nodes_df.drop("node").columns), "node"
    )
    components_df = members_df.groupBy("component").agg(
        F.min("id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        F.min(sort_key).node.alias("leader"),
    )
    return join_skewed(members_df, components_df, ["component"]).drop("component")

"""Incremental maintenance of the current codes from the code tables' change feeds (inserts, updates and deletes).

Each change retracts its before image and adds its after image. The stream stores the net weight of every version, so
the result is independent of arrival order and batching. Unlike a running maximum, net weights also handle deletes:
when the latest version is deleted, the previous one becomes current again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswalk.families import FAMILIES
from crosswalk.operators.diffs import to_weighted_rows
from crosswalk.operators.joins import join_skewed
from crosswalk.operators.mutations import union_all
from crosswalk.records.codes import (
    ITEM_KEY,
    to_common_schema,
    get_latest_versions,
    filter_code_versions,
)
from crosswalk.sources.changes import Change
from crosswalk.sources.scratch import stage
from crosswalk.sources.store import open_store
from crosswalk.streaming.feeds import (
    CATCH_UP_FEED,
    Feed,
    MicroBatch,
    read_changes,
    run_stream,
    read_pruned_by_keys,
    read_or_empty,
)

CURRENT_CODES = "current_codes"
VERSION_WEIGHTS = "current_codes_versions"


def stream_current_codes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    feed: Feed = CATCH_UP_FEED,
) -> DataFrame:
    """Incrementally update and return the current codes lookup. A late-arriving older version never replaces a code.

    In a plain directory, new versions arrive as files. For a store, the stream consumes every change to its code
    tables, including applies, compactions and undos. An item is removed from the lookup once it has no versions left.
    """
    change_streams = (
        to_common_schema(
            to_weighted_rows(read_changes(spark, source, family.code_table, feed)),
            family,
            "weight",
        )
        for family in FAMILIES
    )
    weighted_versions = filter_code_versions(union_all(change_streams))
    store = open_store(spark, source, output)
    run_stream(store, CURRENT_CODES, weighted_versions, _update_current_codes, feed)
    return read_or_empty(
        store.tables, CURRENT_CODES, _get_current_versions(weighted_versions).schema
    )


def _update_current_codes(batch: MicroBatch) -> list[Change]:
    """Add the batch's weights to the stored weights and recompute the current code for the affected items only."""
    deltas = weights = stage(_sum_version_weights(batch.rows), batch.tables.spark)
    item_keys = deltas.select(ITEM_KEY).distinct()
    if VERSION_WEIGHTS in batch.tables.entries:
        existing = join_skewed(
            read_pruned_by_keys(batch.tables, VERSION_WEIGHTS, deltas, ITEM_KEY),
            item_keys,
            ITEM_KEY,
            "semi",
        )
        weights = stage(_sum_version_weights(deltas.unionByName(existing)))
    return [
        Change.replace_keys(VERSION_WEIGHTS, item_keys, weights),
        Change.replace_keys(CURRENT_CODES, item_keys, _get_current_versions(weights)),
    ]


def _sum_version_weights(df: DataFrame) -> DataFrame:
    """Sum the weights of each distinct version, dropping versions with a net weight of zero."""
    return (
        df.groupBy(df.drop("weight").columns)
        .agg(F.sum("weight").alias("weight"))
        .filter("weight <> 0")
    )


def _get_current_versions(weights: DataFrame) -> DataFrame:
    """Return each item's latest version with a positive weight.

    A negative weight is a retraction that arrived before the change it cancels, so it is ignored.
    """
    return get_latest_versions(weights.filter("weight > 0").drop("weight"))

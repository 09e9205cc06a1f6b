"""Apply a central queue to multiple regional databases with overlapping ids."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from crosswalk.apply.batch import (
    build_batch_changes,
    build_done_rows,
    add_audit_columns,
    assign_new_code_ids,
)
from crosswalk.families import FAMILIES
from crosswalk.operators.mutations import union_all
from crosswalk.plans.regions import CENTRAL_QUEUE, REGION_FIELD
from crosswalk.records.queue import QUEUE_COLUMNS, build_queue_change, read_pending
from crosswalk.session import map_concurrently
from crosswalk.settings import DEFAULTS, Settings
from crosswalk.sources.changes import Change
from crosswalk.sources.scratch import stage
from crosswalk.sources.store import open_output, open_store


def apply_regions(
    spark: SparkSession,
    queue: str,
    regions: Mapping[int, str],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply each pending row of the central ``queue`` to its region's store, and return the updated queue.

    Each region commits its corrections atomically with receipts for the applied rows, and the central queue is then
    updated from those receipts. If a run fails between the two steps, the next run completes it without reapplying
    rows that have a receipt. Rows for regions not listed in ``regions`` stay pending.
    """
    central_store = open_output(spark, queue)
    pending_df = read_pending(central_store.tables, table=CENTRAL_QUEUE)
    receipts_table = f"central_receipts_{hashlib.sha256(central_store.location.encode()).hexdigest()[:12]}"
    pending_region_ids = [
        row[0]
        for row in pending_df.select(REGION_FIELD.name).distinct().collect()
        if row[0] in regions
    ]

    def apply_region(region_id: int) -> DataFrame:
        store = open_store(spark, regions[region_id], regions[region_id])
        region_df = pending_df.filter(col(REGION_FIELD.name) == region_id)
        already_applied_dfs = []
        if receipts_table in store.tables.entries:
            already_applied_dfs = [
                store.tables.read(receipts_table).join(
                    region_df, "queue_id", "left_semi"
                )
            ]
            region_df = region_df.join(already_applied_dfs[0], "queue_id", "left_anti")
        batch_df = stage(
            add_audit_columns(
                assign_new_code_ids(region_df, store.tables, FAMILIES),
                store.tables,
                settings,
            )
        )
        done_df = union_all([build_done_rows(batch_df), *already_applied_dfs])
        if changes := build_batch_changes(batch_df):
            store.commit(*changes, Change.overwrite(receipts_table, done_df))
        return done_df.select(*QUEUE_COLUMNS, lit(region_id).alias(REGION_FIELD.name))

    if pending_region_ids:
        other_regions_df = pending_df.filter(
            ~col(REGION_FIELD.name).isin(pending_region_ids)
        ).select(*QUEUE_COLUMNS, REGION_FIELD.name)
        queue_df = union_all(
            [
                *map_concurrently(spark, apply_region, pending_region_ids),
                other_regions_df,
            ]
        )
        central_store.commit(
            build_queue_change(queue_df, replacing=FAMILIES, table=CENTRAL_QUEUE)
        )
    return central_store.tables.read(CENTRAL_QUEUE)

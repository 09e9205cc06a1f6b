"""Streaming apply job, which applies each pending queue row exactly once as it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from crosswalk.apply.batch import (
    build_batch_changes,
    build_done_rows,
    add_audit_columns,
    assign_new_code_ids,
)
from crosswalk.families import FAMILIES
from crosswalk.operators.mutations import delete_where, union_all
from crosswalk.records.codes import to_common_schema
from crosswalk.records.queue import (
    QUEUE,
    QUEUE_COLUMNS,
    build_pending_condition,
    filter_pending_entries,
    build_queue_change,
    read_pending,
)
from crosswalk.settings import DEFAULTS, Settings
from crosswalk.sources import files
from crosswalk.sources.changes import Change
from crosswalk.sources.schemas import LINEAGE_FIELD
from crosswalk.sources.scratch import stage
from crosswalk.sources.store import open_store, pin_mark
from crosswalk.streaming.feeds import (
    CATCH_UP_FEED,
    Feed,
    MicroBatch,
    read_feed,
    run_stream,
    read_pruned_by_keys,
)

INITIAL_CODE_IDS_MARKER = "code ids before continuous applying"


def stream_apply_queue(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    feed: Feed = CATCH_UP_FEED,
) -> DataFrame:
    """Apply incoming queue rows to the stored codes, providers, audit log and queue; return both code tables.

    When run in place on a store, the job consumes that store's own queue as planners write to it. Each micro-batch
    applies the current state of all pending rows in the store. The result is therefore independent of how a planner's
    rows are split across files and batches, and rows withdrawn or applied in the meantime are skipped.

    Rows from any other feed are added to the stored queue. They may be duplicated or out of order: an older entry
    never overwrites a newer one, and updates only affect code rows that existed when the stream first started.
    """
    store = open_store(spark, source, output, follows=None if feed.location else QUEUE)
    is_own_queue = (
        files.qualify_path(spark, str(feed.location or source)) == store.location
    )
    initial_max_ids = store.tables.marks.get(INITIAL_CODE_IDS_MARKER) or {
        family.name: store.tables.highest_id(family.code_table) for family in FAMILIES
    }

    def process_batch(batch: MicroBatch) -> list[Change]:
        tables = batch.tables
        pending_df = read_pending(batch.tables).select(QUEUE_COLUMNS)
        incoming_df = (
            pending_df if is_own_queue else stage(_get_unprocessed_rows(batch), spark)
        )
        batch.marks[INITIAL_CODE_IDS_MARKER] = initial_max_ids
        if not is_own_queue and not feed.location:
            batch.marks[pin_mark(QUEUE)] = None
        if (max_queue_id := incoming_df.agg(F.max("queue_id")).first()[0]) is None:
            return []
        entries_df = stage(
            add_audit_columns(
                assign_new_code_ids(
                    filter_pending_entries(incoming_df), tables, FAMILIES
                ),
                tables,
                batch.settings,
            )
        )
        passthrough_dfs = [
            pending_df.join(incoming_df, "queue_id", "left_anti"),
            delete_where(incoming_df, expr(build_pending_condition())),
        ]
        queue_change = build_queue_change(
            union_all([build_done_rows(entries_df), *passthrough_dfs]),
            replacing=FAMILIES,
        )
        return [
            *build_batch_changes(entries_df, not is_own_queue),
            queue_change.with_highest_id(max(max_queue_id, tables.highest_id(QUEUE))),
        ]

    stream_name = "apply_own" if is_own_queue else "apply"
    run_stream(
        store,
        stream_name,
        read_feed(spark, source, QUEUE, feed),
        process_batch,
        feed,
        settings,
    )
    return union_all(
        to_common_schema(
            store.tables.read(family.code_table, LINEAGE_FIELD),
            family,
            when(col("code_id") <= initial_max_ids[family.name], col("code_id")).alias(
                "old_code_id"
            ),
            LINEAGE_FIELD.name,
        )
        for family in FAMILIES
    )


def _get_unprocessed_rows(batch: MicroBatch) -> DataFrame:
    """Deduplicate the batch by ``queue_id`` and drop rows already in the stored queue's history."""
    history_df = delete_where(
        read_pruned_by_keys(batch.tables, QUEUE, batch.rows, ["queue_id"]),
        expr(build_pending_condition()),
    )
    return batch.rows.dropDuplicates(["queue_id"]).join(
        history_df, "queue_id", "left_anti"
    )

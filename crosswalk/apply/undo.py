"""Revert an apply run while preserving later corrections.

A store retains earlier snapshots, so a run's effect is the diff between the snapshots before and after it. Each
inserted or updated row is compared with its current version. Every action records its queue id on the row it
writes, so a later action is detected even if it wrote the same values.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from crosswalk.families import FAMILIES
from crosswalk.functions.logic import first_match
from crosswalk.operators.mutations import union_all, update_from
from crosswalk.records.audit import AUDIT_LOG
from crosswalk.session import map_concurrently
from crosswalk.sources.changes import Change
from crosswalk.sources.schemas import ID, LINEAGE_FIELD, SCHEMAS
from crosswalk.sources.scratch import stage
from crosswalk.sources.store import Store, open_store
from crosswalk.sources.tables import Tables, load_commit

UNDO_LOG = "undo_log"

KEPT = "kept"
REMOVED = "removed"
RESTORED = "restored"

# Columns written by an action. The undo log reports the first column listed for each table.
WRITTEN_COLUMNS = {
    "providers": ["hl7_id"],
    **{f.code_table: list(f.code_columns.values()) for f in FAMILIES},
}


class UndoError(ValueError):
    """Raised when the given commits are not an apply run. Nothing has been written."""


def undo_apply(
    spark: SparkSession, source: str, first_commit: int, last_commit: int
) -> DataFrame:
    """Revert the apply runs in a range of commits, as listed by ``store_history``.

    Inserted rows are deleted, and updated rows are restored to their previous values. Rows that have since been
    written by another action, edited or deleted are left as is. The queue and the audit log are unchanged, so any
    reopened gap is planned again. Reverting the same commits a second time is a no-op.

    Returns:
        This run's ``undo_log`` rows: ``table_name``, ``row_id``, the ``queue_id`` of the action that took effect, the
        ``outcome``, and the code or HL7 id before the run, after it, and as currently stored.

    Raises:
        UndoError: The commits do not exist, or one of them changed providers or codes outside an apply run.
    """
    store = open_store(spark, source)
    label = f"undoing {first_commit} to {last_commit} of {store.location}"
    if not store.tables.commit_labelled(label):
        store.commit(
            *_build_undo_changes(
                *_get_before_after_snapshots(store, first_commit, last_commit),
                store.tables,
            ),
            label=label,
        )
    undo_log_df = (
        store.tables.read(UNDO_LOG)
        .filter(col("commit") == store.tables.commit_labelled(label))
        .drop("commit")
    )

    def with_final_value(table: str) -> DataFrame:
        key = SCHEMAS[table].names[0]
        table_log_df = undo_log_df.filter(col("table_name") == table)
        current_df = store.tables.read_near(
            table, table_log_df.select(col("row_id").alias(key)), key
        )
        final_values_df = current_df.select(key, WRITTEN_COLUMNS[table][0]).toDF(
            "row_id", "value_final"
        )
        return table_log_df.join(final_values_df, "row_id", "left").select(
            *undo_log_df.columns, "value_final"
        )

    return union_all(map(with_final_value, WRITTEN_COLUMNS))


def _get_before_after_snapshots(
    store: Store, first_commit: int, last_commit: int
) -> tuple[Tables, Tables]:
    """Return the snapshots before and after the commits, validating that only apply runs changed providers or codes."""
    if not 1 <= first_commit <= last_commit <= store.tables.version:
        raise UndoError(f"The store has no commits {first_commit} to {last_commit}")
    snapshots = [
        load_commit(store.spark, store.location, version)
        for version in range(first_commit - 1, last_commit + 1)
    ]

    def has_changed(table: str, before: Tables, after: Tables) -> bool:
        return (
            table not in before.entries
            or before.entries[table].folders() != after.entries[table].folders()
        )

    for snapshot_pair in pairwise(snapshots):
        # Importing a source snapshot also changes the audit log.
        is_apply_run = has_changed(AUDIT_LOG, *snapshot_pair) and not has_changed(
            "encounters", *snapshot_pair
        )
        if (
            any(has_changed(table, *snapshot_pair) for table in WRITTEN_COLUMNS)
            and not is_apply_run
        ):
            raise UndoError(
                f"Commit {snapshot_pair[1].version} changed providers or codes, but is no apply run"
            )
    return snapshots[0], snapshots[-1]


def _build_undo_changes(before: Tables, after: Tables, current: Tables) -> list[Change]:
    """Build the changes that revert the diff between two snapshots and append to the undo log."""
    tables = list(WRITTEN_COLUMNS)
    classified_dfs = map_concurrently(
        current.spark,
        lambda table: stage(_classify_changed_rows(table, before, after, current)),
        tables,
    )
    undo_log_df = union_all(
        _build_undo_log_rows(table, df)
        for table, df in zip(tables, classified_dfs, strict=True)
    )
    return [
        *(
            _build_revert_change(table, df)
            for table, df in zip(tables, classified_dfs, strict=True)
        ),
        Change.append(
            UNDO_LOG,
            undo_log_df.withColumn("commit", lit(current.version + 1).cast(ID)),
        ),
    ]


def _classify_changed_rows(
    table: str, before: Tables, after: Tables, current: Tables
) -> DataFrame:
    """Return the id, ``before`` and ``after`` images and undo outcome of rows that are new or whose values changed."""
    key = SCHEMAS[table].names[0]
    written_columns = WRITTEN_COLUMNS[table]

    def build_value_struct(image: str, *extra_columns: str) -> Column:
        return struct(
            *(col(f"{image}.{name}") for name in [*written_columns, *extra_columns])
        )

    is_insert = col("before").isNull()
    changes_df = after.changes_since(before, table, LINEAGE_FIELD).withColumn(
        key, col(f"after.{key}")
    )
    changes_df = stage(
        changes_df.filter(
            is_insert
            | ~build_value_struct("before").eqNullSafe(build_value_struct("after"))
        )
    )
    current_df = current.read_near(table, changes_df, key, LINEAGE_FIELD).select(
        key, struct("*").alias("now")
    )
    is_unchanged = build_value_struct("now", LINEAGE_FIELD.name).eqNullSafe(
        build_value_struct("after", LINEAGE_FIELD.name)
    )
    outcome = first_match({KEPT: ~is_unchanged, REMOVED: is_insert}, RESTORED)
    return changes_df.join(current_df, key, "left").select(
        key, "before", "after", outcome.alias("outcome")
    )


def _build_revert_change(table: str, classified_df: DataFrame) -> Change:
    merge_key = SCHEMAS[table].names[:1]
    outcome = col("outcome")
    before_columns = (
        f"before.{name}" for name in [*WRITTEN_COLUMNS[table], LINEAGE_FIELD.name]
    )
    restored_df = classified_df.filter(outcome == RESTORED).select(
        *merge_key, *before_columns
    )

    def merge(target_df: DataFrame) -> DataFrame:
        return update_from(
            target_df.join(
                classified_df.filter(outcome == REMOVED), merge_key, "left_anti"
            ),
            restored_df,
            merge_key,
        )

    return Change.rewrite(
        table, classified_df.filter(outcome != KEPT), merge_key, merge
    )


def _build_undo_log_rows(table: str, classified_df: DataFrame) -> DataFrame:
    logged_column = WRITTEN_COLUMNS[table][0]
    return classified_df.select(
        lit(table).alias("table_name"),
        col(SCHEMAS[table].names[0]).alias("row_id"),
        col(f"after.{LINEAGE_FIELD.name}").alias("queue_id"),
        "outcome",
        col(f"before.{logged_column}").alias("value_before"),
        col(f"after.{logged_column}").alias("value_applied"),
    )

"""Merge the inserts, updates and deletes that staff made in the source system into a store's master tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from crosswalk.operators.mutations import delete_where, union_all, update_from
from crosswalk.session import map_concurrently
from crosswalk.sources import files
from crosswalk.sources.changes import Change
from crosswalk.sources.schemas import KEYED_TABLES, SCHEMAS, find_schema_errors
from crosswalk.sources.scratch import short_lived_staging, stage
from crosswalk.sources.store import Store, open_store
from crosswalk.sources.tables import Tables, get_table_path

# Optional delete flag column. When true, the edit deletes the row with the matching ID.
REMOVE = "remove"


class EditError(ValueError):
    """Raised when edits fail validation. None of the edits are applied."""


def import_edits(
    spark: SparkSession, source: str, edits: str, output: str | None = None
) -> DataFrame:
    """Apply a directory of edits in one commit, and return insert, update and delete counts per table.

    The directory holds a ``<table>.parquet`` for any of the providers, users, facilities and code tables. Each row is
    upserted by ID, or deleted if its ``remove`` column is true. The import is idempotent.

    Raises:
        EditError: If no edit files are found or ``commit_edits`` rejects the edits.
    """
    paths = {
        table: path
        for table in KEYED_TABLES
        if files.exists(spark, path := get_table_path(str(edits), table))
    }
    if not paths:
        raise EditError(f"{edits} holds none of {', '.join(KEYED_TABLES)}")
    store = open_store(spark, source, output)
    previous_snapshot = store.tables
    commit_edits(
        store, {table: spark.read.parquet(path) for table, path in paths.items()}
    )
    changes = (
        store.tables.changes_since(previous_snapshot, table).select(
            lit(table), "change"
        )
        for table in paths
    )
    return (
        union_all(df.toDF("table_name", "change") for df in changes)
        .groupBy("table_name", "change")
        .count()
    )


def commit_edits(
    store: Store, edits: Mapping[str, DataFrame], label: str | None = None
) -> None:
    """Apply edits to master tables in a single commit with an optional label.

    Raises:
        EditError: If a table is not a master table, is missing a declared column, or has null or duplicate IDs.
    """
    errors = [
        f"{table} cannot be edited" for table in edits if table not in KEYED_TABLES
    ]
    errors = errors or [
        error
        for table, df in edits.items()
        for error in find_schema_errors(table, df.schema)
    ]
    if errors:
        raise EditError("; ".join(errors))
    with short_lived_staging(store.spark):
        staged = {table: stage(df) for table, df in edits.items()}
        changes = map_concurrently(
            store.spark,
            lambda table: _build_edit_change(store.tables, table, staged[table]),
            list(edits),
        )
        store.commit(*changes, label=label)


def _build_edit_change(tables: Tables, table: str, edits: DataFrame) -> Change:
    key = SCHEMAS[table].names[0]
    row_count, distinct_id_count, max_id = edits.agg(
        count("*"), count_distinct(key), F.max(key)
    ).first()
    if row_count != distinct_id_count:
        raise EditError(f"Each edit of {table} needs a {key} of its own")
    is_delete = col(REMOVE) if REMOVE in edits.columns else lit(False)
    deletes = edits.filter(is_delete)
    upserts = delete_where(edits, is_delete).select(SCHEMAS[table].names)

    def merge(target: DataFrame) -> DataFrame:
        # Updated rows keep the extra columns that apply runs write beyond the declared schema.
        updated = update_from(target.join(deletes, key, "left_anti"), upserts, [key])
        return union_all([updated, upserts.join(target, key, "left_anti")])

    return Change.rewrite(table, edits, [key], merge).with_highest_id(
        max(max_id or 0, tables.highest_id(table))
    )

"""Build a batch (an immutable snapshot of pending entries) and the table changes derived from it.

The batch captures every value that could differ between evaluations: new code ids, timestamps and the
audit user. Once it is persisted, all downstream writes are deterministic and can be retried.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from operator import call

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from crosswalk.families import FAMILIES, PM, Family
from crosswalk.functions.clock import time_literal
from crosswalk.functions.logic import as_flag
from crosswalk.operators.mutations import get_latest_per_key, update_from
from crosswalk.operators.ordered import OrderedGroups, RunningSum, sample_split_points
from crosswalk.records.audit import AUDIT_LOG, get_audit_user_id, build_audit_value
from crosswalk.records.interfaces import is_in_family, get_value_by_family
from crosswalk.records.queue import DONE, to_queue_rows
from crosswalk.session import map_concurrently
from crosswalk.settings import Settings
from crosswalk.sources.changes import Change
from crosswalk.sources.schemas import (
    INSERTED_CODE_FIELD,
    LINEAGE_FIELD,
    SCHEMAS,
    with_lineage,
)
from crosswalk.sources.tables import Tables


def add_audit_columns(
    pending_df: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Add ``audit_user_id``, and the run time as ``applied_at`` in UTC and ``logged_at`` in local time."""
    return pending_df.withColumns(
        {
            "audit_user_id": get_audit_user_id(tables, settings),
            "applied_at": time_literal(settings.run_at),
            "logged_at": time_literal(settings.local_run_at),
        }
    )


def assign_new_code_ids(
    pending_df: DataFrame, tables: Tables, families: Sequence[Family]
) -> DataFrame:
    """Add ``new_code_id``, assigning the next available ids in queue order to entries without a ``code_id``.

    Whether an entry is an insert or an update depends only on its code id, not on its action type.
    """
    is_insert = col("code_id").isNull()
    tasks = [
        partial(
            OrderedGroups, sample_split_points(pending_df), ["family"], ["queue_id"]
        )
    ]
    tasks += [partial(tables.highest_id, family.code_table) for family in families]
    ordered_groups, *max_ids = map_concurrently(tables.spark, call, tasks)
    numbered_df = ordered_groups.scan(
        pending_df, new_code_id=RunningSum(as_flag(is_insert))
    )
    id_offset = get_value_by_family(dict(zip(families, map(lit, max_ids), strict=True)))
    return numbered_df.withColumn(
        "new_code_id", when(is_insert, id_offset + col("new_code_id"))
    )


def build_hl7_updates(batch_df: DataFrame) -> DataFrame:
    """Return the HL7 id from each provider's latest PM entry, even if it is null."""
    updates_df = batch_df.filter(
        is_in_family(PM) & col("provider_id").isNotNull()
    ).select(
        "provider_id",
        col("provider_hl7_id").alias("hl7_id"),
        col("queue_id").alias(LINEAGE_FIELD.name),
    )
    return get_latest_per_key(updates_df, ["provider_id"], LINEAGE_FIELD.name)


def build_code_updates(batch_df: DataFrame, family: Family) -> DataFrame:
    """Return the update values from the latest entry for each ``code_id``."""
    updates_df = batch_df.filter(
        is_in_family(family) & col("code_id").isNotNull()
    ).select(
        "code_id",
        *(
            col(common_name).alias(column)
            for common_name, column in family.code_columns.items()
        ),
        col("queue_id").alias(LINEAGE_FIELD.name),
    )
    return get_latest_per_key(updates_df, ["code_id"], LINEAGE_FIELD.name)


def build_code_inserts(batch_df: DataFrame, family: Family) -> DataFrame:
    """Build a row for the family's code table from each entry without a ``code_id``. Duplicates are kept."""
    inserts_df = batch_df.filter(is_in_family(family) & col("code_id").isNull()).select(
        col("new_code_id").alias("code_id"),
        "interface_id",
        col("provider_id").alias("item_id"),
        *(
            col(common_name).alias(column)
            for common_name, column in family.code_columns.items()
        ),
        "flag",
        *(lit("").alias(column) for column in family.blank_columns),
        col("queue_id").alias(LINEAGE_FIELD.name),
    )
    return inserts_df.to(with_lineage(SCHEMAS[family.code_table]))


def build_batch_changes(
    batch_df: DataFrame, out_of_order: bool = False
) -> list[Change]:
    """Build the batch's changes to codes, providers and the audit log, skipping families without entries.

    Set ``out_of_order`` for entries from a feed that does not read the tables. Such an entry never overwrites a row
    written by a newer entry. It also cannot know the ids assigned here, so it never updates a row inserted by another
    out-of-order entry.
    """
    max_new_ids = dict(batch_df.groupBy("family").agg(F.max("new_code_id")).collect())
    changes = (
        [Change.append(AUDIT_LOG, build_audit_rows(batch_df))] if max_new_ids else []
    )
    for family in FAMILIES:
        if family.name in max_new_ids:
            changes.append(
                build_code_change(batch_df, family, out_of_order).with_highest_id(
                    max_new_ids[family.name]
                )
            )
    if PM.name in max_new_ids:
        changes.append(build_provider_change(batch_df, out_of_order))
    return changes


def build_provider_change(batch_df: DataFrame, out_of_order: bool = False) -> Change:
    """Build the change that updates the providers' HL7 ids."""
    return _build_upsert_change(
        "providers", build_hl7_updates(batch_df), None, out_of_order
    )


def build_code_change(
    batch_df: DataFrame, family: Family, out_of_order: bool = False
) -> Change:
    """Build the upsert for a family's code table. Updating a deleted row is a no-op."""
    inserts_df = build_code_inserts(batch_df, family).withColumn(
        INSERTED_CODE_FIELD.name, when(lit(out_of_order), col("code_id"))
    )
    return _build_upsert_change(
        family.code_table,
        build_code_updates(batch_df, family),
        inserts_df,
        out_of_order,
    )


def _build_upsert_change(
    table: str, updates_df: DataFrame, inserts_df: DataFrame | None, out_of_order: bool
) -> Change:
    merge_key = SCHEMAS[table].names[:1]

    def should_skip_update(update: Column) -> Column:
        return (col(LINEAGE_FIELD.name) > update[LINEAGE_FIELD.name]) | col(
            INSERTED_CODE_FIELD.name
        ).isNotNull()

    def merge(target_df: DataFrame) -> DataFrame:
        target_df = target_df.to(
            StructType([*SCHEMAS[table], LINEAGE_FIELD, INSERTED_CODE_FIELD])
        )
        return update_from(
            target_df,
            updates_df,
            merge_key,
            unless=should_skip_update if out_of_order else None,
        )

    return Change.rewrite(table, updates_df, merge_key, merge, inserts_df)


def build_audit_rows(batch_df: DataFrame) -> DataFrame:
    """Build one audit row per batch entry, including entries that change nothing."""
    return batch_df.select(
        "interface_id",
        get_value_by_family(
            {family: lit(family.interface_type) for family in FAMILIES}
        ).alias("interface_type"),
        col("audit_user_id").alias("user_id"),
        col("logged_at").alias("updated_at"),
        "flag",
        build_audit_value().alias("value"),
        col("provider_id").alias("key_field"),
        col("queue_id").alias(LINEAGE_FIELD.name),
    )


def build_done_rows(batch_df: DataFrame) -> DataFrame:
    """Return the batch's queue rows marked as done, each with the id of the code row it wrote."""
    overrides = {
        "is_implemented": lit(DONE),
        "modified_at": col("applied_at"),
        "code_id": coalesce("code_id", "new_code_id"),
    }
    return to_queue_rows(batch_df, overrides, INSERTED_CODE_FIELD)

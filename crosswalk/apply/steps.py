"""Run individual apply steps to preview the effect of each on its table.

These steps do not acknowledge the queue, so a full run on their output would reapply their changes. They therefore never
modify their source, even if it is a store: results go to ``output``, or to a new store in the shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from crosswalk.apply.batch import (
    build_audit_rows,
    build_code_change,
    build_provider_change,
    add_audit_columns,
    assign_new_code_ids,
)
from crosswalk.families import Family, LAB, MAPPING_COLUMNS, PM
from crosswalk.records.audit import AUDIT_LOG, get_audit_user_id
from crosswalk.records.interfaces import is_in_family
from crosswalk.records.queue import QUEUE, filter_pending_entries
from crosswalk.settings import DEFAULTS, Settings
from crosswalk.sources.changes import Change
from crosswalk.sources.schemas import LINEAGE_FIELD, SCHEMAS
from crosswalk.sources.scratch import stage
from crosswalk.sources.store import Store, open_side_store
from crosswalk.sources.tables import open_tables


def pending_actions(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the pending queue entries, with the audit user they will be logged under."""
    tables = open_tables(spark, source)
    return filter_pending_entries(tables.read(QUEUE)).select(
        "queue_id",
        *MAPPING_COLUMNS,
        "code_id",
        "code",
        "internal_code",
        "flag",
        when(is_in_family(PM), col("provider_hl7_id")).alias("provider_hl7_id"),
        get_audit_user_id(tables, settings).alias("audit_user_id"),
    )


def sync_provider_hl7(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Update each provider's HL7 id from its latest pending PM entry, and return the providers."""
    store = open_side_store(spark, source, output)
    pending_df = filter_pending_entries(store.tables.read(QUEUE), [PM])
    store.commit(build_provider_change(pending_df))
    return store.tables.read("providers", LINEAGE_FIELD)


def upsert_pm_codes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert pending entries into the PM code table and return it; ``old_code_id`` is null for inserted rows."""
    return _upsert_codes(open_side_store(spark, source, output), PM)


def upsert_lab_codes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert pending entries into the lab code table and return it; ``old_code_id`` is null for inserted rows."""
    return _upsert_codes(open_side_store(spark, source, output), LAB)


def append_audit_entries(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append one audit entry per pending entry, and return the full log. Existing entries are not rewritten."""
    store = open_side_store(spark, source, output)
    pending_df = add_audit_columns(
        filter_pending_entries(store.tables.read(QUEUE)), store.tables, settings
    )
    store.commit(Change.append(AUDIT_LOG, build_audit_rows(pending_df)))
    return store.tables.read(AUDIT_LOG, LINEAGE_FIELD)


def _upsert_codes(store: Store, family: Family) -> DataFrame:
    before, table = store.tables, family.code_table
    batch_df = stage(
        assign_new_code_ids(
            filter_pending_entries(before.read(QUEUE), [family]), before, [family]
        )
    )
    store.commit(
        build_code_change(batch_df, family).with_highest_id(
            batch_df.agg(F.max("new_code_id")).first()[0]
        )
    )
    old_code_id = before.id_if_present(table).alias("old_code_id")
    return store.tables.read(table, LINEAGE_FIELD).select(
        *SCHEMAS[table].names, old_code_id, LINEAGE_FIELD.name
    )

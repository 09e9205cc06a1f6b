"""Move rows that jobs no longer need from the working tables to archive tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from crosswalk.families import FAMILIES, Family
from crosswalk.functions.clock import truncate_to_month, time_literal
from crosswalk.functions.logic import first_match
from crosswalk.operators.joins import join_skewed, flag_matches
from crosswalk.operators.mutations import delete_where, union_all
from crosswalk.records.codes import is_code_version, normalize_item_flag
from crosswalk.records.queue import (
    QUEUE,
    QUEUE_COLUMNS,
    is_done,
    filter_pending_entries,
)
from crosswalk.session import map_concurrently
from crosswalk.settings import DEFAULTS, Settings, shift_months
from crosswalk.sources.changes import Change
from crosswalk.sources.schemas import (
    INSERTED_CODE_FIELD,
    LINEAGE_FIELD,
    SCHEMAS,
    with_lineage,
)
from crosswalk.sources.scratch import stage
from crosswalk.sources.store import Store, open_store
from crosswalk.sources.tables import Tables

QUEUE_ARCHIVE = "mapping_queue_archive"

# Number of calendar months to retain completed rows in the queue, including the month of the run.
RETENTION_MONTHS = 3


def archive_done_actions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    done_before: date | None = None,
) -> DataFrame:
    """Move rows applied before a UTC cutoff date to an archive partitioned by month; return the union of both tables.

    By default, the queue retains the month of the run and the previous two months. Completed rows with a null
    ``modified_at`` are never archived.
    """
    cutoff = done_before or shift_months(
        settings.run_at.date().replace(day=1), 1 - RETENTION_MONTHS
    )
    store = open_store(spark, source, output)
    queue = store.tables.read(QUEUE, INSERTED_CODE_FIELD)
    is_expired = is_done() & (col("modified_at") < time_literal(cutoff))
    expired_rows = queue.filter(is_expired).withColumn(
        "archive_month", truncate_to_month("modified_at")
    )
    store.commit(
        Change.append(QUEUE_ARCHIVE, expired_rows, partition_by="archive_month"),
        Change.overwrite(QUEUE, delete_where(queue, is_expired)).with_highest_id(
            store.tables.highest_id(QUEUE)
        ),
    )
    tables_by_label = {"queue": QUEUE, "archive": QUEUE_ARCHIVE}
    dfs = (
        store.tables.read(table).withColumn("stored_in", lit(label))
        for label, table in tables_by_label.items()
    )
    return union_all(dfs).select(*QUEUE_COLUMNS, "stored_in", "archive_month")


def classify_codes_for_compaction(tables: Tables, family: Family) -> DataFrame:
    """Annotate each code table row with its item's ``current_code_id`` and its compaction outcome (``fate``)."""
    item_key = ["item_id", "item_kind", "interface_id"]
    codes = tables.read(
        family.code_table, LINEAGE_FIELD, INSERTED_CODE_FIELD
    ).withColumn("item_kind", normalize_item_flag())
    multi_version_items = (
        codes.filter(is_code_version())
        .groupBy(*item_key)
        .agg(F.max("code_id").alias("newest"), count("*").alias("versions"))
        .filter(col("versions") > 1)
    )
    current_code_id = when(is_code_version(), coalesce("newest", "code_id"))
    joined = join_skewed(codes, multi_version_items, item_key, "left").withColumn(
        "current_code_id", current_code_id
    )
    outcomes = {
        "untouched": col("current_code_id").isNull(),
        "current": col("code_id") == col("current_code_id"),
        "held": col("is_awaited"),
    }
    flagged = flag_matches(
        joined,
        filter_pending_entries(tables.read(QUEUE), [family]),
        ["code_id"],
        "is_awaited",
    )
    classified = flagged.withColumns(
        {"family": lit(family.name), "fate": first_match(outcomes, "archived")}
    )
    return classified.drop("item_kind", "newest", "versions", "is_awaited")


def compact_code_versions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Move superseded versions to ``pm_codes_archive`` and ``lab_codes_archive``; return each row's outcome.

    Current codes are unchanged. A superseded row is retained while a pending queue entry still references it.
    """
    return compact_codes(open_store(spark, source, output))


def compact_codes(store: Store, label: str | None = None) -> DataFrame:
    """Run the compaction described in ``compact_code_versions`` on an open store, with an optional commit label."""
    classified_dfs = map_concurrently(
        store.spark,
        lambda family: stage(classify_codes_for_compaction(store.tables, family)),
        FAMILIES,
    )
    should_archive = col("fate") == "archived"
    changes = []
    for family, df in zip(FAMILIES, classified_dfs, strict=True):
        columns = with_lineage(SCHEMAS[family.code_table]).names
        overwrite = Change.overwrite(
            family.code_table,
            df.filter(~should_archive).select(*columns, INSERTED_CODE_FIELD.name),
        )
        overwrite = overwrite.differing_only_in(
            df.filter(should_archive).select("code_id")
        )
        changes.append(
            overwrite.with_highest_id(
                store.tables.entries[family.code_table].highest_id
            )
        )
        changes.append(
            Change.append(
                f"{family.code_table}_archive",
                df.filter(should_archive).select(columns),
            )
        )
    store.commit(*changes, label=label)
    return union_all(
        df.select("family", "code_id", "current_code_id", "fate")
        for df in classified_dfs
    )

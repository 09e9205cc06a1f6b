"""Close or withdraw pending queue entries that would be redundant or harmful to apply."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from crosswalk.apply.batch import build_audit_rows, build_done_rows, add_audit_columns
from crosswalk.families import FAMILIES, MAPPING_COLUMNS, MAPPING_KEY
from crosswalk.functions.clock import utc_to_local
from crosswalk.functions.logic import as_flag, first_match
from crosswalk.operators.joins import join_skewed
from crosswalk.operators.mutations import union_all
from crosswalk.plans.actions import build_required_actions
from crosswalk.plans.scope import Scope
from crosswalk.records.audit import AUDIT_LOG, get_entry_family, build_audit_value
from crosswalk.records.codes import get_provider_codes
from crosswalk.records.interfaces import is_on_interfaces
from crosswalk.records.queue import (
    QUEUE,
    QUEUE_COLUMNS,
    build_pending_condition,
    filter_pending_entries,
    build_queue_change,
)
from crosswalk.settings import DEFAULTS, Settings
from crosswalk.sources.changes import Change
from crosswalk.sources.scratch import stage
from crosswalk.sources.store import open_store
from crosswalk.sources.tables import Tables

WITHDRAWN_TABLE = "mapping_queue_withdrawn"


def find_partially_applied_entries(tables: Tables, settings: Settings) -> DataFrame:
    """Return pending entries whose exact code is already current, also matching on ``code_id`` when it is set.

    ``new_code_id`` identifies the matching code row. ``was_audited`` is 1 if the change has been logged since the
    entry was queued.
    """
    current_codes = get_provider_codes(tables).select(
        *MAPPING_COLUMNS, "code", col("code_id").alias("new_code_id")
    )
    applied = stage(
        join_skewed(
            filter_pending_entries(tables.read(QUEUE)),
            current_codes,
            [*MAPPING_KEY, "code"],
        )
        .filter(col("code_id").isNull() | (col("code_id") == col("new_code_id")))
        .withColumn("value", build_audit_value())
    )
    join_keys = [*MAPPING_KEY, "value"]
    # These entries are usually few enough to broadcast, which lets Spark run the semi-join before any shuffle.
    last_logged = (
        tables.read(AUDIT_LOG)
        .withColumns({"family": get_entry_family(), "provider_id": col("key_field")})
        .groupBy(*join_keys)
        .agg(F.max("updated_at").alias("last_logged_at"))
        .join(applied.select(*join_keys).distinct(), join_keys, "left_semi")
    )
    was_audited = col("last_logged_at") >= utc_to_local(
        "created_at", settings.time_zone
    )
    return join_skewed(applied, last_logged, join_keys, "left").withColumn(
        "was_audited", as_flag(was_audited)
    )


def recover_half_applied(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Mark pending entries as done if a failed run already wrote their code, and return them.

    This package never leaves entries in that state, but tables migrated from a non-transactional system may have them.
    Codes are not rewritten, and audit entries are added only where missing.
    """
    store = open_store(spark, source, output)
    recovered = stage(
        add_audit_columns(
            find_partially_applied_entries(store.tables, settings),
            store.tables,
            settings,
        )
    )
    queue_rows = union_all(
        [_read_pending_excluding(store.tables, recovered), build_done_rows(recovered)]
    )
    store.commit(
        build_queue_change(queue_rows, replacing=FAMILIES),
        Change.append(
            AUDIT_LOG, build_audit_rows(recovered.filter(col("was_audited") == 0))
        ),
    )
    return recovered.select(
        "queue_id", *MAPPING_COLUMNS, col("new_code_id").alias("code_id"), "was_audited"
    )


def find_obsolete_entries(scope: Scope) -> DataFrame:
    """Return pending entries on the scope's interfaces that match no mapping gap or have a newer duplicate."""
    pending = filter_pending_entries(scope.tables.read(QUEUE)).filter(
        is_on_interfaces(scope.interfaces)
    )
    latest_required = (
        pending.groupBy(*MAPPING_KEY)
        .agg(F.max("queue_id").alias("kept_queue_id"))
        .join(build_required_actions(scope), MAPPING_KEY, "left_semi")
    )
    reasons = {
        "not_needed": col("kept_queue_id").isNull(),
        "repeat": col("queue_id") < col("kept_queue_id"),
    }
    classified = join_skewed(pending, latest_required, MAPPING_KEY, "left").withColumn(
        "reason", first_match(reasons)
    )
    return classified.filter(col("reason").isNotNull())


def withdraw_obsolete_actions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Remove obsolete pending entries for automated interfaces from the queue, and return them.

    Run this between the plan and apply steps, since planning never retracts entries and applying never revalidates
    them. The removed rows are preserved in full in ``mapping_queue_withdrawn``.
    """
    store = open_store(spark, source, output)
    withdrawn = stage(find_obsolete_entries(Scope.automated(store.tables, settings)))
    remaining = _read_pending_excluding(store.tables, withdrawn)
    store.commit(
        build_queue_change(remaining, replacing=FAMILIES).with_highest_id(
            store.tables.highest_id(QUEUE)
        ),
        Change.append(
            WITHDRAWN_TABLE, withdrawn.select(*QUEUE_COLUMNS, "reason", "kept_queue_id")
        ),
    )
    return withdrawn.select("queue_id", *MAPPING_COLUMNS, "reason", "kept_queue_id")


def _read_pending_excluding(tables: Tables, excluded: DataFrame) -> DataFrame:
    return (
        tables.read(QUEUE)
        .filter(build_pending_condition())
        .join(excluded, "queue_id", "left_anti")
    )

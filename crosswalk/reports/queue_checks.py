"""Queue consistency checks: stale or conflicting pending entries, HL7 side effects and mapping drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    max_by,
    struct,
    trim,
    when,
)

from crosswalk.apply.batch import build_hl7_updates
from crosswalk.families import MAPPING_COLUMNS, MAPPING_KEY, PM
from crosswalk.functions.logic import is_not_true, first_match
from crosswalk.functions.text import fold, text_equals, text_differs
from crosswalk.operators.joins import join_skewed
from crosswalk.operators.mutations import get_latest_per_key, union_all
from crosswalk.plans.scope import Scope
from crosswalk.records.codes import read_code_rows, get_provider_codes
from crosswalk.records.interfaces import (
    is_in_family,
    is_on_interfaces,
    get_live_interfaces,
)
from crosswalk.records.providers import get_eligible_providers
from crosswalk.records.queue import (
    QUEUE,
    is_done,
    filter_mapping_entries,
    filter_pending_entries,
)
from crosswalk.settings import DEFAULTS, Settings
from crosswalk.sources.schemas import LINEAGE_FIELD
from crosswalk.sources.tables import Tables, open_tables


def _get_current_codes(tables: Tables) -> DataFrame:
    return get_provider_codes(tables).select(
        *MAPPING_COLUMNS,
        col("code_id").alias("current_code_id"),
        col("code").alias("current_code"),
    )


def stale_pending_actions(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label each pending entry as ``valid`` or with the first reason it has become stale since planning."""
    tables = open_tables(spark, source)
    npis = get_eligible_providers(tables, settings).select("provider_id", "npi")
    existing_codes = read_code_rows(tables).select(
        "family", "code_id", lit(True).alias("row_exists")
    )

    # Inserts have no code_id, so they bypass that join to avoid skewing all null keys into one task.
    queued = filter_pending_entries(tables.read(QUEUE))
    is_insert = col("code_id").isNull()
    updates = join_skewed(
        queued.filter(~is_insert), existing_codes, ["code_id", "family"], "left"
    )
    pending = join_skewed(
        union_all([updates, queued.filter(is_insert)]), npis, ["provider_id"], "left"
    )
    pending = join_skewed(pending, _get_current_codes(tables), MAPPING_KEY, "left")
    stale_conditions = {
        "dead_interface": is_not_true(is_on_interfaces(get_live_interfaces(tables))),
        "ineligible_provider": col("npi").isNull(),
        "code_gone": col("code_id").isNotNull() & col("row_exists").isNull(),
        "outdated_value": is_not_true(text_equals("code", trim("npi"))),
        "already_present": text_equals("code", "current_code"),
        "wrong_target": ~col("code_id").eqNullSafe(col("current_code_id")),
    }
    verdict = first_match(stale_conditions, "valid").alias("verdict")
    return pending.select("queue_id", *MAPPING_COLUMNS, "current_code_id", verdict)


def conflicting_pending_writes(spark: SparkSession, source: str) -> DataFrame:
    """Find HL7 ids, code rows and new codes targeted by multiple pending entries, with the last-write-wins value."""

    def build_write_struct(
        kind: str, condition: Column, value_col: str, target_col: str, interface: Column
    ) -> Column:
        fields = {
            "kind": lit(kind),
            "interface": interface,
            "target": col(target_col),
            "value": col(value_col),
        }
        return when(
            condition, struct(*(field.alias(name) for name, field in fields.items()))
        )

    any_interface = lit(0).cast("long")
    writes = array(
        build_write_struct(
            "hl7", is_in_family(PM), "provider_hl7_id", "provider_id", any_interface
        ),
        build_write_struct(
            "update", col("code_id").isNotNull(), "code", "code_id", any_interface
        ),
        build_write_struct(
            "insert",
            col("code_id").isNull(),
            "code",
            "provider_id",
            col("interface_id"),
        ),
    )
    conflict_key = ["kind", "family", "interface", "target"]
    return (
        filter_pending_entries(open_tables(spark, source).read(QUEUE))
        .select("queue_id", "family", inline(writes))
        .dropna(subset=conflict_key)
        .groupBy(*conflict_key)
        .agg(
            F.max("queue_id").alias("last_queue_id"),
            F.min("queue_id").alias("first_queue_id"),
            count("*").alias("writes"),
            # Wrap in a struct so that null counts as a distinct value.
            count_distinct(struct(fold("value"))).alias("distinct_values"),
            max_by("value", "queue_id").alias("winning_value"),
        )
        .filter(col("writes") > 1)
        .select(
            "kind",
            "last_queue_id",
            "family",
            "first_queue_id",
            "writes",
            "distinct_values",
            "winning_value",
        )
    )


def hl7_side_effects(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find currently correct PM mappings that a pending entry would break by changing the HL7 id.

    A provider's HL7 id is shared across interfaces and overwritten by every PM entry, so a stale entry for one
    interface invalidates the provider's codes on all the others. ``queue_id`` identifies that entry.
    """
    scope = Scope.live(open_tables(spark, source), settings, [PM])
    hl7_updates = build_hl7_updates(
        filter_pending_entries(scope.tables.read(QUEUE), [PM])
    ).withColumnsRenamed({"hl7_id": "next_hl7_id", LINEAGE_FIELD.name: "queue_id"})
    providers_with_updates = get_eligible_providers(scope.tables, settings).join(
        hl7_updates, "provider_id"
    )
    changed_providers = providers_with_updates.filter(
        text_differs("hl7_id", "next_hl7_id")
    )
    return (
        scope.held_codes(changed_providers)
        .filter(col("is_correct") == 1)
        .select(
            "interface_id",
            "provider_id",
            "code_id",
            "hl7_id",
            "next_hl7_id",
            "queue_id",
        )
    )


def mapping_drift(spark: SparkSession, source: str) -> DataFrame:
    """Find mappings whose code has been removed, edited or replaced since the queue last applied it."""
    tables = open_tables(spark, source)
    applied = filter_mapping_entries(tables.read(QUEUE).filter(is_done())).select(
        *MAPPING_COLUMNS,
        "queue_id",
        col("modified_at").alias("applied_at"),
        col("code").alias("applied_code"),
        "code_id",
    )
    code_changed = text_differs("applied_code", "current_code")
    drift_conditions = {
        "removed": col("current_code_id").isNull(),
        "edited": code_changed & (col("current_code_id") == col("code_id")),
        "replaced": code_changed,
    }
    return (
        get_latest_per_key(applied, MAPPING_KEY, "queue_id")
        .join(_get_current_codes(tables), MAPPING_KEY, "left")
        .withColumn("drift", first_match(drift_conditions))
        .filter(col("drift").isNotNull())
        .select(
            *applied.drop("code_id").columns, "current_code_id", "current_code", "drift"
        )
    )

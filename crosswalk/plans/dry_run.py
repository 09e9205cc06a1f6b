"""Dry runs that preview the loaders' gaps and actions on every live interface without modifying any table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, inline

from crosswalk.families import INTERFACE_KEY, LAB, MAPPING_COLUMNS, MAPPING_KEY, PM
from crosswalk.functions.logic import first_match
from crosswalk.operators.joins import flag_matches
from crosswalk.plans.actions import build_required_actions, get_skip_reason
from crosswalk.plans.enqueue import assess_gaps, count_per_interface
from crosswalk.plans.loaders import CONSTRAINT_VIOLATION, PLANNED
from crosswalk.plans.requests import validate_requests, with_standard_request
from crosswalk.plans.scope import GAP_CONSTRAINTS, GAP_SCHEMA, Scope
from crosswalk.records.interfaces import read_interface_rows
from crosswalk.records.queue import QUEUE, filter_pending_entries
from crosswalk.session import get_shuffle_partitions
from crosswalk.settings import DEFAULTS, Settings
from crosswalk.sources.snapshot import make_table_reader, take_snapshot
from crosswalk.sources.store import open_output
from crosswalk.sources.tables import open_tables

GAP_COLUMNS = [name for name in GAP_SCHEMA.names if name != "family"]


def pm_mapping_gaps(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return working providers with a missing or incorrect PM code whose home facility is set up for the interface."""
    return (
        Scope.live(open_tables(spark, source), settings, [PM])
        .gaps()
        .select(*GAP_COLUMNS)
    )


def lab_mapping_gaps(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return working providers with a missing or incorrect lab code whose home facility is linked to the lab."""
    return (
        Scope.live(open_tables(spark, source), settings, [LAB])
        .gaps()
        .select(*GAP_COLUMNS)
    )


def gap_constraint_violations(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the gaps that would fail their interface's load, with one row per violated constraint."""
    gaps_df = Scope.live(open_tables(spark, source), settings).gaps()
    return (
        gaps_df.filter(GAP_CONSTRAINTS.are_broken())
        .select(*MAPPING_COLUMNS, "facility_id", inline(GAP_CONSTRAINTS.violations()))
        .select(*MAPPING_COLUMNS, "violation", "facility_id", "value_length")
    )


def mapping_actions(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the insert or update that each working provider needs on each interface, regardless of the queue."""
    return build_required_actions(Scope.live(open_tables(spark, source), settings))


def snapshot_actions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    buckets: int | None = None,
) -> DataFrame:
    """Write a bucketed snapshot of the source and return its ``mapping_actions``.

    Use this to start a review: later dry runs and reports on the snapshot see the same rows and join providers to
    their accounts without a shuffle. ``buckets`` defaults to the session's number of shuffle partitions.
    """
    store = open_output(spark, output)
    take_snapshot(
        store,
        make_table_reader(spark, str(source)),
        buckets or get_shuffle_partitions(spark),
    )
    return mapping_actions(spark, store.location, settings)


def pm_actions(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the actions required for automated PM interfaces, without reading lab codes or links."""
    return build_required_actions(
        Scope.automated(open_tables(spark, source), settings, [PM])
    )


def lab_actions(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the actions required for automated labs, without reading PM codes."""
    return build_required_actions(
        Scope.automated(open_tables(spark, source), settings, [LAB])
    )


def skipped_gaps(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the gaps that never get a queued action, with the skip reason. Staff must close them manually."""
    scope = Scope.live(open_tables(spark, source), settings, [PM])
    reason = get_skip_reason(scope).alias("reason")
    return (
        scope.gaps()
        .select(*MAPPING_COLUMNS, "facility_id", "specialty", "code_id", reason)
        .dropna(subset="reason")
    )


def plan_report(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each listed interface would be planned by its loader, with its new and queued action counts."""
    tables = open_tables(spark, source)
    scope = Scope.live(tables, settings)
    requests_df = with_standard_request(read_interface_rows(tables), settings)
    flagged_df = flag_matches(
        assess_gaps(scope.gaps(), scope),
        filter_pending_entries(tables.read(QUEUE)),
        MAPPING_KEY,
        "is_queued",
    )
    status = coalesce(
        "reject_reason",
        first_match({CONSTRAINT_VIOLATION: col("broken_gaps") > 0}, PLANNED),
    )
    return (
        validate_requests(requests_df, scope.interfaces, settings)
        .join(count_per_interface(flagged_df), INTERFACE_KEY, "left")
        .select(
            *INTERFACE_KEY,
            status.alias("status"),
            "broken_gaps",
            "new_actions",
            "queued_actions",
        )
        .fillna(0)
    )

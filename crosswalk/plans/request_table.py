"""Run a table of loader requests as one batch job, e.g. for a backfill or for per-interface date windows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    monotonically_increasing_id,
    when,
)

from crosswalk.families import INTERFACE_KEY, MAPPING_KEY
from crosswalk.functions.clock import time_literal
from crosswalk.functions.logic import first_match
from crosswalk.operators.joins import join_skewed
from crosswalk.plans.actions import ACTION_COLUMNS
from crosswalk.plans.enqueue import QueueMergePlan
from crosswalk.plans.loaders import CONSTRAINT_VIOLATION, FAILED, PLANNED, LoadError
from crosswalk.plans.requests import REQUEST_SCHEMA, validate_requests
from crosswalk.plans.scope import Scope
from crosswalk.plans.windows import find_requested_gaps
from crosswalk.records.interfaces import sort_for_planning, read_interface_rows
from crosswalk.records.queue import read_pending
from crosswalk.settings import DEFAULTS, Settings
from crosswalk.sources.changes import Change
from crosswalk.sources.scratch import stage
from crosswalk.sources.store import open_store

REQUEST_LOG = "request_log"
REJECTED = "rejected"


def plan_requests(
    spark: SparkSession,
    source: str,
    requests: DataFrame,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Plan a batch of requests, each with its own interface and date range, and return the merged actions.

    The resulting queue is the same as if the requests ran sequentially, in any order. A request that is rejected, or
    has a gap in its date range that violates a constraint, enqueues nothing and does not block other requests.
    One row per request is appended to ``request_log``.

    Args:
        spark: The Spark session.
        source: Location of the source tables.
        requests: ``family``, ``interface_id``, ``match_method``, ``start_date`` and ``end_date``, plus an optional
            integer ``request_id`` used for reporting. Overlapping and duplicate requests are allowed.
        output: The store to commit to.
        settings: The run timestamp and site-specific rules.

    Returns:
        One row per action, with the number of contributing ``requests``, their lowest id as ``first_request``, the
        provider's ``first_appt`` at its home facility in their date ranges, and its ``pending_rows`` after the merge.

    Raises:
        LoadError: If ``requests`` is missing a required column.
    """
    store = open_store(spark, source, output)
    scope = Scope.live(store.tables, settings)
    validated_requests = stage(
        validate_requests(_assign_request_ids(requests), scope.interfaces, settings)
    )
    accepted_requests = validated_requests.filter(col("reject_reason").isNull())
    requested_interfaces = read_interface_rows(store.tables).join(
        accepted_requests.select(INTERFACE_KEY).distinct(), INTERFACE_KEY
    )
    scope = replace(scope, interfaces=sort_for_planning(requested_interfaces))
    candidate_gaps, request_gaps = find_requested_gaps(scope, accepted_requests)
    request_gaps = stage(request_gaps)
    report = stage(_build_request_report(validated_requests, request_gaps))

    planned_requests = report.filter(col("status") == PLANNED).select(
        "request", "request_id"
    )
    request_stats = (
        join_skewed(request_gaps.filter("has_action"), planned_requests, ["request"])
        .groupBy(*MAPPING_KEY)
        .agg(
            count("*").alias("requests"),
            F.min("request_id").alias("first_request"),
            F.min("first_appt").alias("first_appt"),
        )
    )
    merge_plan = QueueMergePlan(candidate_gaps.join(request_stats, MAPPING_KEY), scope)
    store.commit(
        merge_plan.merge(scope.interfaces),
        Change.append(
            REQUEST_LOG,
            report.drop("request").withColumn("run_at", time_literal(settings.run_at)),
        ),
    )
    pending_counts = (
        read_pending(store.tables)
        .groupBy(*MAPPING_KEY)
        .agg(count("*").alias("pending_rows"))
    )
    stat_columns = request_stats.drop(*MAPPING_KEY).columns
    return merge_plan.gaps.join(pending_counts, MAPPING_KEY).select(
        *ACTION_COLUMNS, *stat_columns, "pending_rows"
    )


def _assign_request_ids(requests: DataFrame) -> DataFrame:
    """Add a unique surrogate key, ``request``, which also serves as ``request_id`` if that column is absent."""
    if missing_columns := [
        name for name in REQUEST_SCHEMA.names if name not in requests.columns
    ]:
        raise LoadError(f"The requests lack {', '.join(missing_columns)}")
    request_id = col(
        "request_id" if "request_id" in requests.columns else "request"
    ).cast("long")
    typed_columns = (col(field.name).cast(field.dataType) for field in REQUEST_SCHEMA)
    keyed_requests = requests.withColumn("request", monotonically_increasing_id())
    return keyed_requests.select(
        "request", request_id.alias("request_id"), *typed_columns
    )


def _build_request_report(
    validated_requests: DataFrame, request_gaps: DataFrame
) -> DataFrame:
    """Return each request with its ``status``, ``reason``, and counts of ``broken_gaps`` and ``actions`` to merge."""
    counts = request_gaps.groupBy("request").agg(
        count_if("is_broken").alias("broken_gaps"),
        count_if("has_action").alias("actions"),
    )
    has_failed = col("broken_gaps") > 0
    outcome_columns = {
        "status": first_match(
            {REJECTED: col("reject_reason").isNotNull(), FAILED: has_failed}, PLANNED
        ),
        "reason": coalesce("reject_reason", when(has_failed, CONSTRAINT_VIOLATION)),
        "actions": when(has_failed, 0).otherwise(col("actions")),
    }
    requests_with_counts = validated_requests.join(counts, "request", "left").fillna(
        0, counts.columns[1:]
    )
    return requests_with_counts.withColumns(outcome_columns).drop("reject_reason")

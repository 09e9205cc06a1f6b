"""Streaming planner that queues a provider's mapping gaps as soon as an appointment at its home facility arrives."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from crosswalk.functions.clock import truncate_to_day, time_literal
from crosswalk.operators.mutations import union_all
from crosswalk.plans.actions import ACTION_COLUMNS
from crosswalk.plans.enqueue import QueueMergePlan, assess_gaps, get_queue_with_old_ids
from crosswalk.plans.scope import GAP_CONSTRAINTS, GAP_SCHEMA, Scope
from crosswalk.records.appointments import WORKPLACE_KEY, filter_appointments
from crosswalk.records.interfaces import sort_for_planning
from crosswalk.settings import DEFAULTS, DateRange, Settings
from crosswalk.sources.changes import Change
from crosswalk.sources.schemas import ID
from crosswalk.sources.scratch import stage
from crosswalk.sources.store import open_store
from crosswalk.sources.tables import open_tables
from crosswalk.streaming.encounters import (
    MONTH_PARTITION_EXPR,
    run_encounter_stream,
    get_last_window,
    read_stored_appointments,
    with_moving_window,
)
from crosswalk.streaming.feeds import (
    CATCH_UP_FEED,
    Feed,
    MicroBatch,
    read_feed,
    start_stream,
)

PLANNER_STREAM_NAME = "plan"
QUARANTINED_GAPS = "gaps_quarantine"
EARLY_BOOKINGS = "early_bookings"
MERGED_ACTIONS = "merged_actions"


def stream_plan_queue(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    feed: Feed = CATCH_UP_FEED,
) -> DataFrame:
    """Plan actions for incoming appointments, merge them into the stored queue, and return the queue.

    Each batch evaluates only its own providers against the latest store snapshot, so other jobs can run concurrently:
    a gap closed by an apply run is not requeued, and a new provider is planned on its next appointment.
    ``merged_actions`` logs the actions that each commit queued or refreshed.

    A stream cannot roll back a load, so a gap that violates a constraint is quarantined individually in
    ``gaps_quarantine`` until a later appointment revalidates it. Appointments after the window are deferred to
    ``early_bookings`` and planned once the window includes them.
    """
    store = open_store(spark, source, output)
    source_tables = open_tables(spark, source)
    run_encounter_stream(
        store, PLANNER_STREAM_NAME, source, _plan_batch, feed, settings
    )
    return get_queue_with_old_ids(source_tables, store.tables)


def start_planner(
    spark: SparkSession,
    source: str,
    output: str,
    feed: Feed,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Start the ``stream_plan_queue`` query without blocking, so the same application can run other jobs."""
    store = open_store(spark, source, output)
    encounters = read_feed(spark, source, "encounters", feed)
    return start_stream(
        store,
        PLANNER_STREAM_NAME,
        encounters,
        with_moving_window(PLANNER_STREAM_NAME, _plan_batch),
        feed,
        settings,
    )


def _plan_batch(batch: MicroBatch) -> list[Change]:
    tables = batch.tables
    settings = batch.settings
    window = batch.settings.window
    appointments = filter_appointments(batch.rows, settings).filter(
        truncate_to_day("enc_ts") >= window.start
    )
    # Only deferred appointments keep their date, so the rest deduplicate to one row per workplace.
    deferred_day = when(
        truncate_to_day("enc_ts") > window.end,
        truncate_to_day("enc_ts").cast("timestamp_ntz"),
    ).alias("enc_ts")
    workplace_days = stage(
        appointments.select(*WORKPLACE_KEY, deferred_day).distinct(), tables.spark
    )
    workplaces = workplace_days.filter(col("enc_ts").isNull()).select(WORKPLACE_KEY)
    planned_until = (get_last_window(tables, PLANNER_STREAM_NAME) or window).end
    unplanned_range = DateRange(
        max(window.start, planned_until + timedelta(days=1)), window.end
    )
    if unplanned_range.days():
        in_window = union_all(
            [
                workplaces,
                *read_stored_appointments(tables, EARLY_BOOKINGS, unplanned_range),
            ]
        )
        workplaces = stage(in_window.select(WORKPLACE_KEY).distinct())

    scope = Scope.live(tables, settings)
    gaps = stage(scope.gaps_at(workplaces).select(GAP_SCHEMA.names))
    invalid_gaps = gaps.filter(GAP_CONSTRAINTS.are_broken()).withColumn(
        "violations", GAP_CONSTRAINTS.violations()
    )
    actions = (
        assess_gaps(gaps, scope).filter(~col("is_broken")).dropna(subset="action_type")
    )
    metadata_columns = {
        "commit": lit(tables.version + 1).cast(ID),
        "run_at": time_literal(settings.run_at),
    }
    return [
        QueueMergePlan(actions, scope).merge(sort_for_planning(scope.interfaces)),
        Change.append(
            MERGED_ACTIONS, actions.select(ACTION_COLUMNS).withColumns(metadata_columns)
        ),
        Change.replace_keys(QUARANTINED_GAPS, workplaces, invalid_gaps),
        Change.append(
            EARLY_BOOKINGS, workplace_days.dropna(subset="enc_ts"), MONTH_PARTITION_EXPR
        ),
    ]

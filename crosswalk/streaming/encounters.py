"""Streaming jobs over the appointment feed. An encounter may be redelivered at any time but is counted only once.

Each batch is deduplicated against the stored rows of the months it touches, so these streams need no other state.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from crosswalk.functions.clock import is_in_date_range, truncate_to_month, time_literal
from crosswalk.functions.logic import first_match
from crosswalk.operators.literals import create_parameter_table
from crosswalk.operators.mutations import union_all
from crosswalk.records.appointments import (
    WORKPLACE_KEY,
    filter_appointments,
    summarize_activity,
)
from crosswalk.settings import DEFAULTS, DateRange, Settings
from crosswalk.sources.changes import Change
from crosswalk.sources.schemas import SCHEMAS
from crosswalk.sources.scratch import stage
from crosswalk.sources.store import Store, open_store
from crosswalk.sources.tables import Tables
from crosswalk.streaming.feeds import (
    CATCH_UP_FEED,
    Feed,
    MicroBatch,
    BatchStep,
    read_feed,
    run_step,
    run_stream,
    read_or_empty,
    unseen,
)

LANDED_ENCOUNTERS = "encounters_by_month"
QUARANTINED_ENCOUNTERS = "encounters_quarantine"
ACTIVITY = "encounter_activity"
COUNTED_APPOINTMENTS = "encounter_activity_appointments"

# An encounter is invalid if any of these is null. The first null column is reported in "problem".
REQUIRED_COLUMNS = ("provider_id", "facility_id", "enc_ts")

MONTH_PARTITION_EXPR = "trunc(date(enc_ts), 'month')"


def stream_encounter_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    feed: Feed = CATCH_UP_FEED,
) -> DataFrame:
    """Ingest deduplicated encounters into a month-partitioned table or a quarantine table; return their union."""
    store = open_store(spark, source, output)
    is_valid = col("problem").isNull()
    encounters = (
        read_feed(spark, source, "encounters", feed)
        .withColumn(
            "problem",
            first_match({name: col(name).isNull() for name in REQUIRED_COLUMNS}),
        )
        .withColumn("enc_month", when(is_valid, truncate_to_month("enc_ts")))
    )

    def ingest_batch(batch: MicroBatch) -> list[Change]:
        valid = batch.rows.filter(is_valid).drop("problem")
        invalid = batch.rows.filter(~is_valid).drop("enc_month")
        return [
            Change.append(
                LANDED_ENCOUNTERS,
                unseen(
                    batch.tables,
                    LANDED_ENCOUNTERS,
                    valid,
                    ["encounter_id"],
                    "enc_month",
                ),
                "enc_month",
            ),
            Change.append(
                QUARANTINED_ENCOUNTERS,
                unseen(batch.tables, QUARANTINED_ENCOUNTERS, invalid, ["encounter_id"]),
            ),
        ]

    run_stream(store, LANDED_ENCOUNTERS, encounters, ingest_batch, feed)
    ingested = union_all(
        read_or_empty(store.tables, table, encounters.schema)
        for table in (LANDED_ENCOUNTERS, QUARANTINED_ENCOUNTERS)
    )
    return ingested.select(*SCHEMAS["encounters"].names, "enc_month", "problem")


def stream_encounter_activity(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    feed: Feed = CATCH_UP_FEED,
) -> DataFrame:
    """Incrementally update and return the activity per provider and facility in the planning window.

    Appointments after the window are stored too. When the window advances, the table is recomputed from the
    monthly partitions it now covers; otherwise each batch adds its own appointments to the totals.
    """
    store = open_store(spark, source, output)

    def update_activity(batch: MicroBatch) -> list[Change]:
        window = batch.settings.window
        appointments = filter_appointments(batch.rows, settings).filter(
            col("enc_ts") >= time_literal(window.start)
        )
        new_rows = stage(
            unseen(
                batch.tables,
                COUNTED_APPOINTMENTS,
                appointments,
                ["encounter_id"],
                MONTH_PARTITION_EXPR,
            ),
            spark,
        )
        append_change = Change.append(
            COUNTED_APPOINTMENTS, new_rows, MONTH_PARTITION_EXPR
        )
        in_window = new_rows.filter(is_in_date_range("enc_ts", window))
        if get_last_window(batch.tables, ACTIVITY) != window:
            in_window = union_all(
                [
                    in_window,
                    *read_stored_appointments(
                        batch.tables, COUNTED_APPOINTMENTS, window
                    ),
                ]
            )
            return [
                append_change,
                Change.overwrite(ACTIVITY, summarize_activity(in_window)),
            ]
        deltas = summarize_activity(in_window)
        agg_exprs = [F.min("first_appt"), F.max("last_appt"), F.sum("appointments")]

        def merge_totals(existing: DataFrame) -> DataFrame:
            return (
                existing.unionByName(deltas)
                .groupBy(*WORKPLACE_KEY)
                .agg(*agg_exprs)
                .toDF(*deltas.columns)
            )

        return [
            append_change,
            Change.rewrite(ACTIVITY, deltas, WORKPLACE_KEY, merge_totals),
        ]

    run_encounter_stream(store, ACTIVITY, source, update_activity, feed, settings)
    empty_appointments = filter_appointments(
        create_parameter_table(spark, [], SCHEMAS["encounters"]), settings
    )
    return read_or_empty(
        store.tables, ACTIVITY, summarize_activity(empty_appointments).schema
    )


def run_encounter_stream(
    store: Store,
    name: str,
    source: str,
    step: BatchStep,
    feed: Feed,
    settings: Settings,
) -> None:
    """Run ``step``, wrapped in ``with_moving_window``, on each micro-batch of encounters.

    After catching up, run the step once more on an empty batch if the window has moved since the last batch.
    """
    windowed_step = with_moving_window(name, step)
    run_stream(
        store,
        name,
        read_feed(store.spark, source, "encounters", feed),
        windowed_step,
        feed,
        settings,
    )
    current_settings = (
        replace(settings, run_at=feed.clock()) if feed.clock else settings
    )
    if get_last_window(store.tables, name) not in (None, current_settings.window):
        run_step(
            store,
            windowed_step,
            create_parameter_table(store.spark, [], SCHEMAS["encounters"]),
            current_settings,
        )


def with_moving_window(name: str, step: BatchStep) -> BatchStep:
    """Wrap ``step`` to commit the planning window with each batch and reject a window that moves backward."""

    def windowed_step(batch: MicroBatch) -> Sequence[Change]:
        window = batch.settings.window
        last_window = get_last_window(batch.tables, name)
        if last_window and (
            window.start < last_window.start or window.end < last_window.end
        ):
            raise ValueError(
                f"{name} has moved on to {last_window.label}; an earlier window needs a new store"
            )
        batch.marks[f"window of {name}"] = [day.isoformat() for day in window]
        return step(batch)

    return windowed_step


def get_last_window(tables: Tables, name: str) -> DateRange | None:
    """Return the last window committed by ``with_moving_window`` for this stream, or None if there is none."""
    bounds = tables.marks.get(f"window of {name}")
    return bounds and DateRange(*map(date.fromisoformat, bounds))


def read_stored_appointments(
    tables: Tables, table: str, days: DateRange
) -> list[DataFrame]:
    """Read a date range of appointments from a month-partitioned table; return an empty list if it does not exist."""
    months = sorted({day.replace(day=1).isoformat() for day in days.days()})
    return (
        [tables.read(table, partitions=months).filter(is_in_date_range("enc_ts", days))]
        if table in tables.entries
        else []
    )

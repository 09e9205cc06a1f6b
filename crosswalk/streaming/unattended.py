"""Unattended pipeline: scheduled planning, followed by the streaming apply and a dashboard refresh."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crosswalk.apply.cycle import before_and_after
from crosswalk.families import INTERFACE_KEY
from crosswalk.functions.clock import truncate_to_day, truncate_to_hour, time_literal
from crosswalk.operators.joins import join_skewed
from crosswalk.plans.loaders import plan_all
from crosswalk.records.queue import read_pending
from crosswalk.settings import DEFAULTS, Settings
from crosswalk.sources.changes import Change
from crosswalk.sources.store import Store, open_store
from crosswalk.sources.tables import load_commit
from crosswalk.streaming.apply import stream_apply_queue
from crosswalk.streaming.audit import stream_audit_hourly
from crosswalk.streaming.feeds import Feed

RUN_REPORTS = "scheduled_run_reports"
LAST_PLANNED_MARKER = "last scheduled run planned"
LAST_FINISHED_MARKER = "last scheduled run finished"


def stream_follow_planner(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    after_days: Sequence[int] = (0, 1, 31),
) -> DataFrame:
    """Execute the scheduled runs against one store and return each run's outcome per mapping.

    The planner runs at each ``after_days`` offset from the run time. After each run, the apply stream catches up on
    the store's queue and the dashboard stream on its audit log; both resume from their checkpoints. ``hour_entries``
    is the dashboard's count for the interface in the hour of the run. Completed runs are skipped on restart.
    """
    if not after_days:
        raise ValueError("The schedule has no run")
    store = open_store(spark, source, output)
    if store.is_new:
        store.commit()
    for offset_days in sorted(after_days):
        run_settings = replace(
            settings, run_at=settings.run_at + timedelta(days=offset_days)
        )
        if (
            store.tables.marks.get(LAST_FINISHED_MARKER, "")
            < run_settings.run_at.isoformat()
        ):
            _plan_and_apply(store, run_settings)
        hourly_counts = stream_audit_hourly(
            spark, store.location, settings=run_settings
        )
        store.refresh()

    reports = store.tables.read(RUN_REPORTS)
    dated_reports = reports.withColumns(
        {
            "run_date": truncate_to_day("run_at"),
            "hour_start": truncate_to_hour("run_at"),
        }
    )
    joined = join_skewed(
        dated_reports, hourly_counts, [*INTERFACE_KEY, "hour_start"], "left"
    )
    return joined.select(
        "run_date",
        *reports.drop("run_at").columns,
        col("entries").alias("hour_entries"),
    )


def _plan_and_apply(store: Store, settings: Settings) -> None:
    spark = store.spark
    run_time = settings.run_at.isoformat()
    if store.tables.marks.get(LAST_PLANNED_MARKER, [None])[0] != run_time:
        plan_all(spark, store.location, settings=settings)
        store.refresh()
        store.commit(marks={LAST_PLANNED_MARKER: [run_time, store.tables.version]})
    planned_snapshot = load_commit(
        spark, store.location, store.tables.marks[LAST_PLANNED_MARKER][1]
    )

    stream_apply_queue(
        spark,
        store.location,
        settings=settings,
        feed=Feed(clock=lambda: settings.run_at),
    )
    store.refresh()
    report = before_and_after(
        read_pending(planned_snapshot), planned_snapshot, store.tables
    )
    store.commit(
        Change.append(
            RUN_REPORTS,
            report.withColumn("run_at", time_literal(settings.local_run_at)),
        ),
        marks={LAST_FINISHED_MARKER: run_time},
    )

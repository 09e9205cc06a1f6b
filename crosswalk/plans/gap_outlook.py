"""Forecast how the gaps change as the planning window advances over the coming weeks, assuming no intervention."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from crosswalk.families import MAPPING_COLUMNS
from crosswalk.plans.gap_view import GAP_CHANGES, refresh
from crosswalk.settings import DEFAULTS, Settings
from crosswalk.sources.schemas import SCHEMAS
from crosswalk.sources.store import Store, open_side_store


def upcoming_gap_changes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    weeks: int = 2,
) -> DataFrame:
    """List the gaps that would open or close in each upcoming weekly run, given the current bookings.

    A gap opens when an appointment at its provider's home facility enters the window, so staff can fix it in advance.
    It closes, still uncorrected, when the last one leaves the window. The runs use a copy and do not modify the source.
    """
    side_store = open_side_store(spark, source, output)
    source_entries = {
        table: entry
        for table, entry in side_store.tables.entries.items()
        if table in SCHEMAS
    }
    store = Store(
        side_store.location,
        replace(side_store.tables, entries=source_entries, marks={}),
    )
    weekly_settings = [
        replace(settings, run_at=settings.run_at + timedelta(weeks=week))
        for week in range(max(weeks, 0) + 1)
    ]
    week = (col("commit") - store.tables.version - 1).cast("int")
    for run_settings in weekly_settings:
        refresh(store, run_settings)
    run_date = get(
        lit([run_settings.run_date for run_settings in weekly_settings]), week
    ).alias("run_date")
    return (
        store.tables.read(GAP_CHANGES)
        .filter(week > 0)
        .select(run_date, *MAPPING_COLUMNS, "facility_id", "change")
    )

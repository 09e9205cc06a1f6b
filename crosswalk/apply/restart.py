"""Crash recovery check: verify on a site's own tables and storage that an interrupted apply run restarts safely."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from crosswalk.apply.run import apply_pending
from crosswalk.families import FAMILIES, INTERFACE_KEY
from crosswalk.functions.logic import first_match
from crosswalk.operators.mutations import union_all
from crosswalk.records.audit import AUDIT_LOG, get_entry_family
from crosswalk.records.codes import read_code_rows
from crosswalk.records.queue import QUEUE, entries, is_done, is_pending
from crosswalk.settings import DEFAULTS, Settings
from crosswalk.sources.scratch import new_scratch_path
from crosswalk.sources.store import open_store
from crosswalk.sources.tables import Tables

CONTROL_TOTAL_COLUMNS = ("code_rows", "audit_rows", "done_rows", "pending_rows")


class SimulatedCrashError(Exception):
    """Raised to simulate a crash between a run's writes."""


def stop_run() -> None:
    """Raise ``SimulatedCrashError``."""
    raise SimulatedCrashError


def compute_control_totals(tables: Tables) -> DataFrame:
    """Count code rows, audit rows, and done and pending queue rows per interface."""
    queue_status = first_match({"done_rows": is_done(), "pending_rows": is_pending()})
    labelled_dfs = [
        read_code_rows(tables).withColumn("total", lit("code_rows")),
        tables.read(AUDIT_LOG).withColumns(
            {"family": get_entry_family(), "total": lit("audit_rows")}
        ),
        entries(tables.read(QUEUE)).withColumn("total", queue_status),
    ]
    return (
        union_all(df.select(*INTERFACE_KEY, "total") for df in labelled_dfs)
        .dropna()
        .groupBy(*INTERFACE_KEY)
        .agg(
            *(
                count_if(col("total") == metric).alias(metric)
                for metric in CONTROL_TOTAL_COLUMNS
            )
        )
    )


def apply_after_stop(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Interrupt each family's apply run before it acknowledges the queue, restart it, and return the control totals.

    The restart reopens the store, so it sees only what the interrupted run persisted. The source is modified
    only if it is a store and is also passed as ``output``.
    """
    output = output or new_scratch_path(spark)
    for family in FAMILIES:
        with suppress(SimulatedCrashError):
            apply_pending(
                open_store(spark, source, output),
                settings,
                [family],
                before_acknowledging=stop_run,
            )
        apply_pending(open_store(spark, source, output), settings, [family])
    return compute_control_totals(open_store(spark, source, output).tables)

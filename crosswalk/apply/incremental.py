"""Incremental reconciliation for daily runs: plan from the materialized gaps instead of recomputing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crosswalk.apply.cycle import run_cycle
from crosswalk.families import INTERFACE_KEY
from crosswalk.plans.gap_view import GAP_TOTALS, GAPS, TOTALS_KEY, refresh
from crosswalk.plans.scope import Scope
from crosswalk.records.appointments import WORKPLACE_KEY
from crosswalk.settings import DEFAULTS, Settings
from crosswalk.sources.store import open_store


def reconcile_incrementally(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run one cycle from the materialized gaps, and return before and after gap counts per facility and active interface.

    Produces the same tables as ``reconcile_all`` and refreshes the materialized gaps. Only the first run scans the full
    appointment window. The remaining ``gaps`` are split into ``missing`` (no code row) and ``wrong`` (a code row exists).
    Facility and interface pairs with no gaps before or after the cycle are omitted.
    """
    store = open_store(spark, source, output)
    refresh(store, settings)
    totals_before_df = store.tables.read(GAP_TOTALS).select(
        *TOTALS_KEY, col("gaps").alias("gaps_before")
    )
    gap_workplaces_df = store.tables.read(GAPS).select(WORKPLACE_KEY).distinct()
    run_cycle(store, Scope.automated(store.tables, settings), gap_workplaces_df)
    refresh(store, settings)
    comparison_df = totals_before_df.join(
        store.tables.read(GAP_TOTALS), TOTALS_KEY, "full"
    ).fillna(0)
    return comparison_df.select(
        *INTERFACE_KEY, "facility_id", "gaps_before", "gaps", "missing", "wrong"
    )

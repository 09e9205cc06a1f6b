"""Predict which fixed gaps will recur, so staff can find the root cause before they are requeued."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, log1p, struct, when

from crosswalk.families import MAPPING_KEY
from crosswalk.functions.clock import interval_literal, time_literal
from crosswalk.functions.logic import as_flag
from crosswalk.functions.npi import is_placeholder
from crosswalk.functions.text import is_one_of, text_equals
from crosswalk.models.logistic import fit_logistic_regression
from crosswalk.operators.joins import join_skewed
from crosswalk.operators.ordered import OrderedGroups, RunningSum, sample_split_points
from crosswalk.plans.actions import INSERT
from crosswalk.records.queue import QUEUE, is_done, filter_mapping_entries
from crosswalk.settings import DEFAULTS, Settings, shift_months
from crosswalk.sources.scratch import stage
from crosswalk.sources.tables import open_tables

RETURN_WINDOW = timedelta(days=30)
RECENT_LOOKBACK = timedelta(days=60)

# Number of full months before the run month whose fixes are scored.
SCORED_MONTHS = 2

# Offsets from the fix time at which the mapping's cumulative queue row count is taken.
ROW_COUNT_OFFSETS = {
    "rows_long_ago": -RECENT_LOOKBACK,
    "rows_at_fix": timedelta(0),
    "rows_afterwards": RETURN_WINDOW,
}


def predict_gap_return(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the probability that each recent fix's mapping is requeued within 30 days, and the actual outcome.

    Features use only provider attributes and the queue state as of the fix. The training period ends a month
    before the scoring period starts, so scoring-period data cannot leak into the training labels.
    """
    tables = open_tables(spark, source)
    scoring_end = settings.run_at.date().replace(day=1)
    scoring_start = shift_months(scoring_end, -SCORED_MONTHS)
    training_end = min(shift_months(scoring_start, -1), scoring_start - RETURN_WINDOW)

    fixed_at = col("modified_at")
    providers = tables.read("providers").select("provider_id", "npi", "hl7_id")
    fixes = stage(
        join_skewed(
            _build_labeled_fixes(tables.read(QUEUE)), providers, ["provider_id"], "left"
        )
    )
    npi = col("npi")
    features = {
        "rows_so_far": log1p("rows_at_fix"),
        "recent_rows": log1p(col("rows_at_fix") - col("rows_long_ago")),
        "was_insert": col("was_insert"),
        "never_correct": as_flag(
            is_placeholder(npi, settings.placeholder_npi_prefixes) | npi.startswith(" ")
        ),
        "hl7_is_npi": as_flag(text_equals("hl7_id", npi)),
    }
    probability = fit_logistic_regression(
        fixes.filter(fixed_at < time_literal(training_end)), features, "came_back"
    )
    return fixes.filter(
        (fixed_at >= time_literal(scoring_start))
        & (fixed_at < time_literal(scoring_end))
    ).select("queue_id", "provider_id", "came_back", probability.alias("probability"))


def _build_labeled_fixes(queue: DataFrame) -> DataFrame:
    """Return each applied entry with its label and its mapping's row counts at ``ROW_COUNT_OFFSETS``.

    Each queue row is an event on its mapping's timeline, and each fix adds one probe row per offset. A running
    count of the events gives the as-of count at every probe, avoiding a self-join on the mapping key.
    """
    fixed_at = col("modified_at")
    created_at = col("created_at")

    def build_event(event_time: Column, probe: str | None) -> Column:
        return struct(event_time.alias("at"), lit(probe).cast("string").alias("probe"))

    probes = (
        build_event(when(is_done(), fixed_at + interval_literal(offset)), name)
        for name, offset in ROW_COUNT_OFFSETS.items()
    )
    fix_cols = [*MAPPING_KEY, "queue_id", "created_at", "modified_at", "was_insert"]
    events = (
        filter_mapping_entries(queue)
        .withColumn("was_insert", as_flag(is_one_of("action_type", INSERT)))
        .select(*fix_cols, inline(array(build_event(created_at, None), *probes)))
        .filter(col("at").isNotNull())
    )
    # Nulls sort first, so a probe's count includes rows created at exactly the same timestamp.
    timeline = OrderedGroups(
        sample_split_points(events), MAPPING_KEY, ["at", "probe", "queue_id"]
    )
    fixes_with_counts = (
        timeline.scan(
            events,
            cheap_to_reread=True,
            so_far=RunningSum(as_flag(col("probe").isNull())),
        )
        .filter(col("probe").isNotNull())
        .groupBy(*fix_cols)
        .agg(
            *(
                F.max(when(col("probe") == name, col("so_far"))).alias(name)
                for name in ROW_COUNT_OFFSETS
            )
        )
    )
    # A row with out-of-order timestamps must not count as its own recurrence.
    own_row_count = as_flag(
        (created_at > fixed_at)
        & (created_at <= fixed_at + interval_literal(RETURN_WINDOW))
    )
    return fixes_with_counts.withColumn(
        "came_back",
        as_flag(col("rows_afterwards") - col("rows_at_fix") > own_row_count),
    )

"""Queue throughput reports: backlog, turnaround times and recurring gaps."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    percentile_approx,
    posexplode,
    struct,
    try_divide,
    when,
)

from crosswalk.families import INTERFACE_KEY, MAPPING_COLUMNS, MAPPING_KEY
from crosswalk.functions.clock import (
    date_literal,
    truncate_to_month,
    seconds_between,
    time_literal,
)
from crosswalk.functions.logic import as_flag
from crosswalk.operators.calendars import fill_missing_days, clamp_to_date_range
from crosswalk.operators.ordered import (
    OrderedGroups,
    PreviousValue,
    sample_split_points,
)
from crosswalk.records.queue import (
    QUEUE,
    filter_interface_entries,
    is_done,
    is_pending,
    filter_mapping_entries,
    compute_turnaround_seconds,
)
from crosswalk.settings import DEFAULTS, DateRange, Settings
from crosswalk.sources.tables import open_tables

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def queue_backlog_daily(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return queued, finished and end-of-day backlog counts per interface and UTC day for the past year.

    The queue is pre-aggregated by interface and day, so the running total scans days rather than individual entries.
    """
    year = DateRange.year_until(settings.run_at.date())
    # Events outside the year are clamped to the day just before or after it.
    padded_range = DateRange(
        year.start - timedelta(days=1), year.end + timedelta(days=1)
    )
    finished_on = when(is_done(), clamp_to_date_range("modified_at", padded_range))
    event_dates = array(clamp_to_date_range("created_at", padded_range), finished_on)
    daily_counts = (
        filter_interface_entries(open_tables(spark, source).read(QUEUE))
        .filter(is_pending() | compute_turnaround_seconds().isNotNull())
        .select(*INTERFACE_KEY, posexplode(event_dates).alias("event", "queue_day"))
        .filter(col("queue_day").isNotNull())
        .groupBy(*INTERFACE_KEY, "queue_day")
        .agg(
            count_if(col("event") == 0).alias("queued"),
            count_if(col("event") == 1).alias("finished"),
        )
    )
    cumulative_window = Window.partitionBy(*INTERFACE_KEY).orderBy("queue_day")
    return (
        fill_missing_days(daily_counts, INTERFACE_KEY, "queue_day", padded_range)
        .withColumn(
            "backlog", F.sum(col("queued") - col("finished")).over(cumulative_window)
        )
        .filter(
            col("queue_day").between(date_literal(year.start), date_literal(year.end))
        )
    )


def queue_turnaround(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize turnaround times and the age of the oldest pending entry per interface and creation month."""

    def to_hours(seconds: Column) -> Column:
        return seconds.cast("double") / SECONDS_PER_HOUR

    turnaround_seconds = col("waited")
    oldest_pending_at = F.min(when(is_pending(), col("created_at")))
    return (
        filter_interface_entries(
            open_tables(spark, source).read(QUEUE).filter(is_pending() | is_done())
        )
        .withColumn("waited", compute_turnaround_seconds())
        .groupBy(*INTERFACE_KEY, truncate_to_month("created_at").alias("created_month"))
        .agg(
            count("*").alias("actions"),
            count_if(is_pending()).alias("pending"),
            count(turnaround_seconds).alias("timed"),
            count_if(turnaround_seconds <= SECONDS_PER_DAY).alias("within_day"),
            try_divide(
                to_hours(F.sum(turnaround_seconds)), count(turnaround_seconds)
            ).alias("mean_hours"),
            to_hours(F.max(turnaround_seconds)).alias("max_hours"),
            to_hours(
                seconds_between(oldest_pending_at, time_literal(settings.run_at))
            ).alias("oldest_pending_hours"),
        )
    )


def approx_turnaround_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate p50, p90 and p99 turnaround times of applied entries per interface, using a mergeable sketch."""
    quantiles = percentile_approx("waited", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        filter_interface_entries(
            open_tables(spark, source).read(QUEUE).filter(is_done())
        )
        .select(
            *INTERFACE_KEY, compute_turnaround_seconds().cast("double").alias("waited")
        )
        .filter(col("waited").isNotNull())
        .groupBy(*INTERFACE_KEY)
        .agg(
            count("*").alias("actions"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def recurring_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find mappings that were requeued after a fix was applied, with the shortest time to recurrence."""
    queued = filter_mapping_entries(open_tables(spark, source).read(QUEUE)).select(
        *MAPPING_COLUMNS, "queue_id", "is_implemented", "created_at", "modified_at"
    )
    # The struct is never null, so PreviousValue always reads the immediately preceding row.
    fix_struct = struct(when(is_done(), col("modified_at")).alias("applied_at"))
    mapping_groups = OrderedGroups(
        sample_split_points(queued), MAPPING_KEY, ["created_at", "queue_id"]
    )
    fixed_at = col("before.applied_at")
    queued_at = col("created_at")
    is_requeued = fixed_at <= queued_at
    return (
        mapping_groups.scan(
            queued, cheap_to_reread=True, before=PreviousValue(fix_struct)
        )
        .groupBy(*MAPPING_COLUMNS)
        .agg(
            count("*").alias("actions"),
            count_if(is_requeued).alias("return_count"),
            F.min(when(is_requeued, seconds_between(fixed_at, queued_at)))
            .cast("long")
            .alias("shortest_hold_seconds"),
            F.max(when(is_requeued, queued_at)).alias("last_return_at"),
            F.max(as_flag(is_pending())).alias("is_pending"),
        )
        .filter(col("return_count") > 0)
    )

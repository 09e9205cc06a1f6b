"""Reports on provider activity by facility and time period, derived from appointments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    datediff,
    floor,
    lag,
    lit,
    min_by,
    pmod,
    struct,
    unix_date,
    when,
)

from crosswalk.families import LAB
from crosswalk.functions.clock import truncate_to_day
from crosswalk.functions.logic import as_flag, is_not_true
from crosswalk.operators.components import group_by_shared_values
from crosswalk.operators.joins import join_skewed
from crosswalk.operators.literals import create_parameter_table
from crosswalk.operators.range_sets import RangeSets
from crosswalk.records.appointments import (
    WORKPLACE_KEY,
    summarize_window_activity,
    filter_appointments,
)
from crosswalk.records.facilities import get_active_offices, get_lab_links
from crosswalk.records.interfaces import get_live_interfaces, cross_join_interfaces
from crosswalk.records.providers import get_eligible_providers
from crosswalk.settings import DEFAULTS, DateRange, Settings
from crosswalk.sources.schemas import DATE, INT, make_schema
from crosswalk.sources.scratch import stage
from crosswalk.sources.tables import open_tables

# A break longer than this (about one planning window) ends an activity period. Must be below 64 to fit the bitmask.
MAX_BREAK_DAYS = 60

# Minimum appointments in the window for a provider to count as working at a facility, which excludes one-off visits.
MIN_SHARED_APPOINTMENTS = 2
UNASSIGNED_PROVIDER = 0


def home_facility_mismatch(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find eligible providers with more appointments in the window at another active office than at their home one."""
    tables = open_tables(spark, source)
    offices = get_active_offices(tables, settings).select("facility_id")
    office_activity = join_skewed(
        summarize_window_activity(tables.read("encounters"), settings),
        offices,
        ["facility_id"],
        "left_semi",
    )
    home_facilities = get_eligible_providers(tables, settings).select(
        *WORKPLACE_KEY, col("facility_id").alias("home_facility_id")
    )
    is_home = col("home_facility_id").isNotNull()
    # The join key is unique on both sides, so there is no skew regardless of how many offices a provider works at.
    return (
        office_activity.join(home_facilities, WORKPLACE_KEY, "full")
        .fillna(0, "appointments")
        .groupBy("provider_id")
        .agg(
            F.max("home_facility_id").alias("home_facility_id"),
            min_by("facility_id", struct(-col("appointments"), "facility_id")).alias(
                "busiest_facility_id"
            ),
            F.max("appointments").alias("busiest_appointments"),
            F.sum(when(is_home, col("appointments"))).alias("home_appointments"),
            F.sum("appointments").alias("total_appointments"),
        )
        .filter(col("busiest_appointments") > col("home_appointments"))
    )


def provider_activity_periods(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sessionize appointments into activity periods per provider and facility, splitting on breaks over 60 days.

    A break within a 60-day block cannot end a period, so each block is pre-aggregated to one row using a bitmask of
    its active days. The window then processes about six rows per provider, facility and year, regardless of volume.
    """
    appointments = filter_appointments(
        open_tables(spark, source).read("encounters"), settings
    ).distinct()
    epoch_day = unix_date(truncate_to_day("enc_ts"))
    day_bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod(epoch_day, lit(MAX_BREAK_DAYS))
    )
    blocks = appointments.groupBy(
        *WORKPLACE_KEY, floor(epoch_day / MAX_BREAK_DAYS)
    ).agg(
        F.min(truncate_to_day("enc_ts")).alias("first_day"),
        F.max(truncate_to_day("enc_ts")).alias("last_day"),
        bit_count(bit_or(day_bit)).alias("active_days"),
        count("*").alias("appointments"),
    )
    block_window = Window.partitionBy(*WORKPLACE_KEY).orderBy("first_day")
    is_period_start = is_not_true(
        datediff("first_day", lag("last_day").over(block_window)) <= MAX_BREAK_DAYS
    )
    return (
        blocks.withColumn(
            "period_no", F.sum(as_flag(is_period_start)).over(block_window).cast("int")
        )
        .groupBy(*WORKPLACE_KEY, "period_no")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum("active_days").alias("active_days"),
            F.sum("appointments").alias("appointments"),
        )
    )


def facility_rollout_groups(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group active offices that share working providers, so a new interface can be rolled out to them together."""
    tables = open_tables(spark, source)
    offices = get_active_offices(tables, settings).select("facility_id")
    regular_activity = summarize_window_activity(
        tables.read("encounters"), settings
    ).filter(
        (col("appointments") >= MIN_SHARED_APPOINTMENTS)
        & (col("provider_id") != UNASSIGNED_PROVIDER)
    )
    edges = stage(
        join_skewed(regular_activity, offices, ["facility_id"], "left_semi").select(
            *WORKPLACE_KEY
        )
    )
    return group_by_shared_values(
        offices, edges, "facility_id", "provider_id"
    ).withColumnsRenamed(
        {
            "group_id": "rollout_id",
            "item_count": "facility_count",
            "value_count": "provider_count",
        }
    )


def approx_active_providers(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the providers in the planning window for each live lab and each run date in the past year.

    An estimate is enough to size a lab's directory, but an exact count is cheaper than a sketch here because
    appointments are pre-aggregated to a small set of run dates per provider and facility before any join.
    """
    tables = open_tables(spark, source)
    labs = get_live_interfaces(tables, [LAB])
    run_dates = DateRange.year_until(settings.run_date).days()
    windows = RangeSets(
        [DateRange.around(day, settings.window_months) for day in run_dates]
    )

    appointments = filter_appointments(
        tables.read("encounters"), settings, windows.span
    )
    lab_activity = join_skewed(
        windows.of_events(appointments, WORKPLACE_KEY, "enc_ts"),
        get_lab_links(tables, labs),
        ["facility_id"],
    )
    provider_ranges = windows.merge(lab_activity, ["provider_id", "interface_id"])
    date_spine = create_parameter_table(
        spark, enumerate(run_dates), make_schema(range_no=INT, run_date=DATE)
    )
    return (
        cross_join_interfaces(date_spine, labs)
        .join(
            windows.count(provider_ranges, ["interface_id"], "active_providers"),
            ["interface_id", "range_no"],
            "left",
        )
        .select("interface_id", "run_date", "active_providers")
        .fillna(0)
    )

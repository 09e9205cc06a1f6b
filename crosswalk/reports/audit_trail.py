"""Audit log reports: mapping history and reconciliation against other records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct, when

from crosswalk.families import LAB, MAPPING_COLUMNS, MAPPING_KEY
from crosswalk.functions.clock import (
    interval_literal,
    truncate_to_month,
    time_literal,
    utc_to_local,
)
from crosswalk.functions.logic import is_not_true, first_match
from crosswalk.functions.text import text_equals, text_differs
from crosswalk.operators.joins import join_skewed
from crosswalk.operators.mutations import union_all
from crosswalk.operators.ordered import (
    NextValue,
    OrderedGroups,
    PreviousValue,
    RunningSum,
    sample_split_points,
)
from crosswalk.records.appointments import filter_appointments
from crosswalk.records.audit import (
    AUDIT_LOG,
    LOGGING_TOLERANCE,
    build_audit_value,
    get_provider_code_changes,
    with_is_automatic,
)
from crosswalk.records.facilities import get_lab_links
from crosswalk.records.interfaces import is_on_interfaces, get_live_interfaces
from crosswalk.records.queue import QUEUE, entries, is_done
from crosswalk.settings import DEFAULTS, Settings
from crosswalk.sources.tables import open_tables


def _deduplicate_by_timestamp(changes_df: DataFrame) -> DataFrame:
    """Keep one value per mapping and timestamp. Simultaneous entries are unordered, so take the maximum value."""
    return changes_df.groupBy(*MAPPING_KEY, "updated_at").agg(
        F.max("value").alias("value")
    )


def mapping_history(spark: SparkSession, source: str) -> DataFrame:
    """Build the SCD Type 2 history of each provider mapping, collapsing consecutive entries with the same value."""
    changes_df = get_provider_code_changes(open_tables(spark, source).read(AUDIT_LOG))
    timeline = OrderedGroups(
        sample_split_points(changes_df), MAPPING_KEY, ["updated_at"]
    )
    # Wrap the value in a struct for a null-safe comparison.
    value = struct("value")
    events_df = timeline.scan(
        _deduplicate_by_timestamp(changes_df),
        before=PreviousValue(value),
        next_at=NextValue(col("updated_at")),
    )
    versioned_df = timeline.scan(
        events_df,
        version_no=RunningSum(is_not_true(col("before") == value).cast("int")),
    )
    return versioned_df.groupBy(*MAPPING_COLUMNS, "version_no", "value").agg(
        F.min("updated_at").alias("valid_from"),
        max_by("next_at", "updated_at").alias("valid_to"),
        count("*").alias("entries"),
    )


def manual_overrides(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    within_hours: int = 720,
) -> DataFrame:
    """Find manual edits that changed a provider's code within ``within_hours`` of its last automatic update."""
    tables = open_tables(spark, source)
    changes_df = with_is_automatic(
        get_provider_code_changes(tables.read(AUDIT_LOG)), tables, settings
    )
    # Manual entries sort first on timestamp ties, so they match only strictly earlier automatic entries.
    timeline = OrderedGroups(
        sample_split_points(changes_df),
        MAPPING_KEY,
        ["updated_at", "is_automatic", "value"],
    )
    automatic_change = when(col("is_automatic"), struct("updated_at", "value"))
    is_within_window = col("updated_at") - col(
        "automatic.updated_at"
    ) <= interval_literal(timedelta(hours=within_hours))
    return (
        timeline.scan(changes_df.distinct(), automatic=PreviousValue(automatic_change))
        .filter(
            ~col("is_automatic")
            & is_within_window
            & text_differs("value", "automatic.value")
        )
        .select(
            *MAPPING_COLUMNS,
            "user_id",
            col("updated_at").alias("edited_at"),
            col("value").alias("manual_value"),
            col("automatic.updated_at").alias("automatic_at"),
            col("automatic.value").alias("automatic_value"),
        )
    )


def lab_code_at_appointment(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count past appointments per lab, facility and month by whether the code logged at the time was correct.

    Uses an as-of join: appointments and log entries are sorted into one timeline per lab and provider, and
    each appointment takes the latest preceding entry. This avoids the fan-out of a many-to-many join.
    """
    tables = open_tables(spark, source)
    labs = get_live_interfaces(tables, [LAB])
    providers_df = tables.read("providers").select("provider_id", "npi")
    past_appointments_df = filter_appointments(
        tables.read("encounters"), settings
    ).filter(col("enc_ts") < time_literal(settings.local_run_at))
    changes_df = get_provider_code_changes(tables.read(AUDIT_LOG)).filter(
        is_on_interfaces(labs)
    )

    def build_events(encounters_df: DataFrame, audit_df: DataFrame) -> DataFrame:
        lab_encounters_df = join_skewed(
            encounters_df.withColumnRenamed("enc_ts", "at"),
            get_lab_links(tables, labs),
            ["facility_id"],
        )
        return union_all(
            [lab_encounters_df, audit_df.withColumnRenamed("updated_at", "at")]
        ).drop("family")

    split_points_df = build_events(
        sample_split_points(past_appointments_df), sample_split_points(changes_df)
    )
    # A log entry has a null encounter id, so it sorts before an appointment at the same time and applies to it.
    timeline = OrderedGroups(
        split_points_df, ["provider_id", "interface_id"], ["at", "encounter_id"]
    )
    # Join each side to providers separately, so that appointments fan out per lab only just before the sort.
    is_wrong = is_not_true(text_equals("value", "npi")).alias("is_wrong")
    code_checks_df = join_skewed(
        _deduplicate_by_timestamp(changes_df), providers_df, ["provider_id"]
    ).select(*MAPPING_KEY, "updated_at", is_wrong)
    appointments_df = join_skewed(
        past_appointments_df, providers_df.drop("npi"), ["provider_id"], "left_semi"
    ).distinct()
    was_wrong = col("was_wrong")
    return (
        timeline.scan(
            build_events(appointments_df, code_checks_df),
            was_wrong=PreviousValue(col("is_wrong")),
        )
        .filter(col("encounter_id").isNotNull())
        .groupBy(
            "interface_id", "facility_id", truncate_to_month("at").alias("appt_month")
        )
        .agg(
            count("*").alias("appointments"),
            count_if(was_wrong.isNull()).alias("not_logged"),
            count_if(~was_wrong).alias("right_code"),
            count_if(was_wrong).alias("wrong_code"),
        )
    )


def unaudited_actions(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find applied queue entries that have no audit log entry with the same value within one minute.

    Queue and log entries are sorted into one timeline. The nearest log entry is always the previous or the
    next one, so only those two are compared, which avoids a range join.
    """
    tables = open_tables(spark, source)
    # Wrap the value in a struct to make it a null-safe key.
    applied_df = entries(tables.read(QUEUE).filter(is_done())).select(
        *MAPPING_COLUMNS,
        utc_to_local("modified_at", settings.time_zone).alias("local_time"),
        struct(build_audit_value().alias("value")).alias("logged"),
        "queue_id",
    )
    changes_df = get_provider_code_changes(tables.read(AUDIT_LOG)).select(
        *MAPPING_COLUMNS,
        col("updated_at").alias("local_time"),
        struct("value").alias("logged"),
    )
    event_time = col("local_time")
    tolerance = interval_literal(LOGGING_TOLERANCE)
    logged_at = when(col("queue_id").isNull(), event_time)
    is_within_tolerance = (col("before") >= event_time - tolerance) | (
        col("after") <= event_time + tolerance
    )

    by_mapping = OrderedGroups(
        sample_split_points(union_all([applied_df, changes_df])),
        MAPPING_KEY,
        ["local_time", "queue_id"],
    )
    events_df = union_all([applied_df, changes_df.distinct()])
    for flag_column, timeline in {
        "has_entry": by_mapping,
        "is_confirmed": by_mapping.divided_by("logged"),
    }.items():
        events_df = timeline.scan(
            events_df, before=PreviousValue(logged_at), after=NextValue(logged_at)
        )
        events_df = events_df.withColumn(flag_column, is_within_tolerance).drop(
            "before", "after"
        )

    reason = first_match(
        {"no_time": event_time.isNull(), "other_value": col("has_entry")}, "no_entry"
    )
    unconfirmed_df = events_df.filter(
        col("queue_id").isNotNull() & is_not_true(col("is_confirmed"))
    )
    return unconfirmed_df.select(
        "queue_id", *MAPPING_COLUMNS, "local_time", reason.alias("reason")
    )

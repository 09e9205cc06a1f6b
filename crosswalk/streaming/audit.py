"""Streaming jobs over the audit log: dashboard counts, user edit sessions, and confirmation of applied actions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, sequence, struct

from crosswalk.families import INTERFACE_KEY, LAB, MAPPING_COLUMNS, MAPPING_KEY, PM
from crosswalk.functions.clock import (
    interval_literal,
    truncate_to_hour,
    time_literal,
    time_bucket,
    utc_to_local,
)
from crosswalk.functions.logic import as_flag, is_not_true
from crosswalk.operators.joins import join_skewed
from crosswalk.operators.mutations import union_all
from crosswalk.records.audit import (
    AUDIT_LOG,
    LOGGING_TOLERANCE,
    get_entry_family,
    filter_manual_edits,
    get_provider_code_changes,
    with_is_automatic,
)
from crosswalk.records.queue import QUEUE, is_done, filter_mapping_entries
from crosswalk.settings import DEFAULTS, Settings
from crosswalk.sources.changes import Change
from crosswalk.sources.schemas import ID, TIME, make_schema
from crosswalk.sources.scratch import stage
from crosswalk.sources.store import open_store
from crosswalk.sources.tables import Tables
from crosswalk.streaming.feeds import (
    CATCH_UP_FEED,
    Feed,
    MicroBatch,
    upsert_streaming_aggregate,
    read_feed,
    run_stream,
    read_pruned_by_keys,
    read_or_empty,
    unseen,
)

HOURLY_COUNTS = "audit_hourly"
SESSIONS = "edit_sessions"
CONFIRMATIONS = "audit_confirmations"
SEEN_EVENTS = "audit_confirmation_events"

# A queue entry is matched against audit entries in the two time buckets that its tolerance interval overlaps.
MATCH_BUCKET_DURATION = 2 * LOGGING_TOLERANCE
FOUR_WEEK_PARTITION_EXPR = f"slot div {timedelta(weeks=4) // MATCH_BUCKET_DURATION}"

SESSION_GAP = timedelta(minutes=30)
SESSION_COUNTS = ("edits", "pm_edits", "lab_edits")
SESSION_SCHEMA = make_schema(
    user_id=ID,
    session_start=TIME,
    session_end=TIME,
    **dict.fromkeys(SESSION_COUNTS, ID),
)


def stream_audit_hourly(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    feed: Feed = CATCH_UP_FEED,
) -> DataFrame:
    """Incrementally update and return the counts of automatic and manual changes per interface and hour."""
    store = open_store(spark, source, output)
    group_key = [*INTERFACE_KEY, "hour_start"]
    counts = (
        with_is_automatic(
            read_feed(spark, source, AUDIT_LOG, feed), store.tables, settings
        )
        .withColumns(
            {"family": get_entry_family(), "hour_start": truncate_to_hour("updated_at")}
        )
        .dropna(subset=group_key)
        .groupBy(*group_key)
        .agg(
            count("*").alias("entries"),
            count_if("is_automatic").alias("automatic_entries"),
            count_if(~col("is_automatic")).alias("manual_entries"),
        )
    )
    return upsert_streaming_aggregate(
        store, HOURLY_COUNTS, counts, ["hour_start", *INTERFACE_KEY], feed
    )


def stream_edit_sessions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    feed: Feed = CATCH_UP_FEED,
) -> DataFrame:
    """Incrementally sessionize each user's manual edits and return the sessions table.

    A gap of more than 30 minutes ends a session. Late events are never dropped and can merge two sessions,
    which Spark's ``session_window`` supports only by re-emitting every session in every batch. The stored table
    serves as the state instead. It is bucketed by time, so a batch rewrites only the buckets of the sessions it
    extends, which are normally the most recent ones.
    """
    store = open_store(spark, source, output)

    def update_sessions(batch: MicroBatch) -> list[Change]:
        fragments = stage(_build_session_fragments(batch.rows), spark)
        adjacent = _read_adjacent_sessions(batch.tables, fragments)
        merged = stage(_merge_sessions(union_all([fragments, *adjacent])))
        return [
            Change.replace_keys(
                SESSIONS,
                union_all([merged, *adjacent]).select("session_end", "user_id"),
                merged,
            )
        ]

    edits = filter_manual_edits(
        read_feed(spark, source, AUDIT_LOG, feed), store.tables, settings
    )
    run_stream(store, SESSIONS, edits, update_sessions, feed)
    return read_or_empty(store.tables, SESSIONS, SESSION_SCHEMA)


def _build_session_fragments(edits: DataFrame) -> DataFrame:
    """Pre-aggregate edits by user and 30-minute bucket to bound rows per user. A bucket never spans two sessions."""
    return (
        edits.groupBy("user_id", time_bucket(col("updated_at"), SESSION_GAP))
        .agg(
            F.min("updated_at").alias("session_start"),
            F.max("updated_at").alias("session_end"),
            count("*").alias("edits"),
            count_if(col("interface_type") == PM.interface_type).alias("pm_edits"),
            count_if(col("interface_type") == LAB.interface_type).alias("lab_edits"),
        )
        .select(SESSION_SCHEMA.names)
    )


def _read_adjacent_sessions(tables: Tables, fragments: DataFrame) -> list[DataFrame]:
    """Read the stored sessions within ``SESSION_GAP`` of the time range covered by each user's fragments.

    Returns an empty list if the sessions table does not exist yet.
    """
    if SESSIONS not in tables.entries:
        return []
    gap = interval_literal(SESSION_GAP)
    bounds = (F.min("session_start") - gap).alias("earliest"), (
        F.max("session_end") + gap
    ).alias("latest")
    # Collect the global lower bound as a literal so the scan can skip older files.
    earliest = fragments.agg(*bounds).first().earliest or date.max
    recent = tables.read(SESSIONS).filter(col("session_end") >= time_literal(earliest))
    is_adjacent = (col("session_end") >= col("earliest")) & (
        col("session_start") <= col("latest")
    )
    adjacent = join_skewed(
        recent, fragments.groupBy("user_id").agg(*bounds), ["user_id"]
    ).filter(is_adjacent)
    return [stage(adjacent.select(SESSION_SCHEMA.names))]


def _merge_sessions(intervals: DataFrame) -> DataFrame:
    """Merge each user's fragments and existing sessions that are at most ``SESSION_GAP`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    prev_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opens",
            is_not_true(
                col("session_start") <= prev_end + interval_literal(SESSION_GAP)
            ),
        )
        .withColumn("session_no", F.sum(as_flag(col("opens"))).over(user_window))
        .groupBy("user_id", "session_no")
        .agg(F.min("session_start"), F.max("session_end"), *map(F.sum, SESSION_COUNTS))
        .drop("session_no")
        .toDF(*SESSION_SCHEMA.names)
    )


def stream_audit_confirmation(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    feed: Feed = CATCH_UP_FEED,
) -> DataFrame:
    """Match applied queue entries to audit entries within the logging tolerance and return all matches.

    Either side may arrive first. Both are stored in a time-partitioned table, and each batch joins its new events
    to the stored events in the same partitions. The time bucket is part of the join key, so an event is compared
    only with events in its own two-minute bucket, and adaptive query execution can split any remaining skew.
    """
    store = open_store(spark, source, output)
    join_key = ["slot", *MAPPING_KEY]
    tolerance = interval_literal(LOGGING_TOLERANCE)
    earliest = col("at") - tolerance
    latest = col("at") + tolerance
    queue_events = (
        filter_mapping_entries(read_feed(spark, source, QUEUE, feed).filter(is_done()))
        .select(
            "queue_id",
            *MAPPING_COLUMNS,
            utc_to_local("modified_at", settings.time_zone).alias("at"),
        )
        .withColumn(
            "slot",
            explode(
                sequence(
                    time_bucket(earliest, MATCH_BUCKET_DURATION),
                    time_bucket(latest, MATCH_BUCKET_DURATION),
                )
            ),
        )
    )
    changes = get_provider_code_changes(
        read_feed(spark, source, AUDIT_LOG, feed)
    ).withColumnRenamed("updated_at", "at")
    audit_events = changes.select(
        *MAPPING_COLUMNS,
        "at",
        time_bucket(col("at"), MATCH_BUCKET_DURATION).alias("slot"),
    )
    # Audit events have a null queue_id. Wrapping it in a struct makes it a null-safe join key.
    events = union_all([queue_events, audit_events]).select(
        *join_key, "at", struct("queue_id").alias("action")
    )

    def match_events(actions: DataFrame, entries: DataFrame) -> DataFrame:
        entries = entries.filter("action.queue_id IS NULL").select(
            *join_key, col("at").alias("audited_at")
        )
        joined = actions.filter("action.queue_id IS NOT NULL").join(entries, join_key)
        within_tolerance = joined.filter(col("audited_at").between(earliest, latest))
        return within_tolerance.select(
            "action.queue_id", "audited_at", *MAPPING_COLUMNS
        )

    def confirm_batch(batch: MicroBatch) -> list[Change]:
        new_events = stage(
            unseen(
                batch.tables,
                SEEN_EVENTS,
                batch.rows,
                events.columns,
                FOUR_WEEK_PARTITION_EXPR,
            ),
            spark,
        )
        existing = read_pruned_by_keys(
            batch.tables, SEEN_EVENTS, new_events, join_key, FOUR_WEEK_PARTITION_EXPR
        )
        matches = match_events(new_events, existing.unionByName(new_events)).union(
            match_events(existing, new_events)
        )
        return [
            Change.append(SEEN_EVENTS, new_events, FOUR_WEEK_PARTITION_EXPR),
            Change.append(CONFIRMATIONS, matches),
        ]

    run_stream(store, CONFIRMATIONS, events, confirm_batch, feed)
    return read_or_empty(
        store.tables, CONFIRMATIONS, match_events(events, events).schema
    )

"""Utilities for reading tables as streams and committing each micro-batch to a store exactly once."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from crosswalk.operators.diffs import as_inserts, build_change_schema
from crosswalk.operators.literals import create_parameter_table
from crosswalk.operators.mutations import union_all
from crosswalk.operators.semi_joins import KeyFilter
from crosswalk.session import borrowed_conf, bounded_tasks
from crosswalk.settings import DEFAULTS, Settings
from crosswalk.sources import files
from crosswalk.sources.changes import Change
from crosswalk.sources.schemas import ID, SCHEMAS
from crosswalk.sources.scratch import short_lived_staging, stage
from crosswalk.sources.store import Store
from crosswalk.sources.tables import Tables, open_tables

CHECKPOINTS_DIR = "_checkpoints"

# Maximum attempts per micro-batch when its commit keeps conflicting with concurrent writers.
MAX_COMMIT_ATTEMPTS = 5

# State is never evicted, so keep it on disk in RocksDB and checkpoint only each batch's changelog.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Starting a query temporarily overrides the session config, so queries must start one at a time.
_STREAM_START_LOCK = Lock()


@dataclass(frozen=True)
class Feed:
    """Source location, trigger and rate limits for a file stream.

    Attributes:
        location: A directory containing ``<table>.parquet``, or a store, to read instead of the job's source.
        every: Processing-time trigger interval, such as ``"1 minute"``. If set, the job runs indefinitely. By
            default it processes the available files, returns, and resumes from its checkpoint on the next run.
        max_files: Maximum files per micro-batch. Overrides ``max_bytes`` if set.
        max_bytes: Maximum bytes per micro-batch, so that a large backlog is split across batches.
        clock: Supplies each micro-batch's run time, which determines its window. Defaults to ``settings.run_at``.
    """

    location: str | None = None
    every: str | None = None
    max_files: int | None = None
    max_bytes: int = 64 * 2**30
    clock: Callable[[], datetime] | None = None


CATCH_UP_FEED = Feed()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's input rows, a snapshot of the store's tables, and settings with the batch's run time.

    Metadata added to ``marks`` is committed together with the batch.
    """

    rows: DataFrame
    tables: Tables
    settings: Settings
    marks: dict[str, Any] = field(default_factory=dict)


BatchStep = Callable[[MicroBatch], Sequence[Change]]


def read_feed(spark: SparkSession, source: str, table: str, feed: Feed) -> DataFrame:
    """Stream a table with its declared schema, from the files in a plain directory or the rows written to a store."""
    return _read_file_stream(
        spark, *_get_source_folders(spark, source, table, feed), SCHEMAS[table], feed
    )


def read_changes(spark: SparkSession, source: str, table: str, feed: Feed) -> DataFrame:
    """Stream a master table's changes in ``compute_row_changes`` format, each tagged with its ``commit``.

    Rows from a plain directory, or from a store's snapshot when its feed was first opened, are inserts at commit 0.
    """
    data_dirs, feed_dirs = _get_source_folders(spark, source, table, feed)
    streams = (
        [_read_file_stream(spark, [], feed_dirs, _get_change_feed_schema(table), feed)]
        if feed_dirs
        else []
    )
    if data_dirs:
        initial_rows = _read_file_stream(spark, data_dirs, [], SCHEMAS[table], feed)
        streams.append(as_inserts(initial_rows).withColumn("commit", lit(0).cast(ID)))
    return union_all(streams)


def read_published_changes(store: Store, table: str) -> DataFrame:
    """Batch-read all changes published to a master table's change feed so far."""
    _, feed_dir = store.open_feed(table)
    if not files.exists(store.spark, feed_dir):
        return create_parameter_table(store.spark, [], _get_change_feed_schema(table))
    return store.spark.read.schema(_get_change_feed_schema(table)).parquet(
        feed_dir, recursiveFileLookup=True
    )


def _get_change_feed_schema(table: str) -> StructType:
    return build_change_schema(SCHEMAS[table]).add("commit", ID)


def _get_source_folders(
    spark: SparkSession, source: str, table: str, feed: Feed
) -> tuple[list[str], list[str]]:
    """Return a table's data directories and, for a store, the feed directory where commits add subdirectories."""
    location = files.qualify_path(spark, str(feed.location or source))
    tables = open_tables(spark, location)
    data_dirs = tables.entries[table].folders()
    feed_dirs = []
    if tables.version:
        data_dirs, *feed_dirs = Store(location, tables).open_feed(table)
    elif not files.exists(spark, data_dirs[0]):
        raise FileNotFoundError(data_dirs[0])
    return data_dirs, feed_dirs


def _read_file_stream(
    spark: SparkSession,
    data_dirs: Sequence[str],
    feed_dirs: Sequence[str],
    schema: StructType,
    feed: Feed,
) -> DataFrame:
    # A file stream accepts one glob pattern, which can match several directories or files on the same file system.
    patterns = defaultdict(list)
    for directory in [*data_dirs, *feed_dirs]:
        root, path = re.fullmatch(r"([^/]+(?://[^/]*)?)/(.*)", directory).groups()
        patterns[root].append(
            re.sub(r"[][{}*?,\\]", r"\\\g<0>", path) + "/*" * (directory in feed_dirs)
        )
    rate_limit = (
        {"maxFilesPerTrigger": feed.max_files}
        if feed.max_files
        else {"maxBytesPerTrigger": feed.max_bytes}
    )
    return union_all(
        spark.readStream.schema(schema)
        .options(**rate_limit)
        .parquet(f"{root}/{{{','.join(paths)}}}")
        for root, paths in patterns.items()
    )


def run_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    step: BatchStep,
    feed: Feed,
    settings: Settings = DEFAULTS,
    mode: str = "append",
) -> None:
    """Call ``start_stream`` and await termination. Task size is bounded, so larger batches use more tasks."""
    # Spark partitions each batch's input files using this session's config, not the query's copy of it.
    with bounded_tasks(store.spark):
        query = start_stream(store, name, stream_df, step, feed, settings, mode)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def start_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    step: BatchStep,
    feed: Feed,
    settings: Settings = DEFAULTS,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that runs ``step`` on each micro-batch of ``stream_df`` and commits the resulting changes.

    The batch ID is committed with the changes. If Spark replays an already committed batch after a restart, it is
    skipped, which gives exactly-once semantics. A batch's run time is persisted before processing, so a replay
    uses the same time.
    """
    checkpoint = f"{store.location}/{CHECKPOINTS_DIR}/{name}"
    if checkpoint in store.tables.marks and not files.exists(store.spark, checkpoint):
        raise FileNotFoundError(
            f"{checkpoint} is gone, so it is unknown which files the store has taken in"
        )

    def resolve_run_time(batch_id: int) -> datetime:
        if not feed.clock:
            return settings.run_at
        if not files.exists(
            store.spark, run_time_path := f"{checkpoint}/times/{batch_id}.json"
        ):
            files.write_json_atomically(
                store.spark, run_time_path, feed.clock().isoformat()
            )
        return datetime.fromisoformat(files.read_json(store.spark, run_time_path))

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.tables.marks.get(checkpoint, -1):
            with bounded_tasks(batch_df.sparkSession, batch_df):
                run_step(
                    store,
                    step,
                    batch_df,
                    replace(settings, run_at=resolve_run_time(batch_id)),
                    {checkpoint: batch_id},
                )
        else:
            # Force evaluation, since Spark saves a batch's state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
    )
    with _STREAM_START_LOCK, borrowed_conf(
        store.spark, _get_state_store_defaults(store.spark)
    ):
        return _with_trigger(writer, feed).start()


def run_step(
    store: Store,
    step: BatchStep,
    batch_df: DataFrame,
    settings: Settings,
    marks: dict[str, Any] | None = None,
) -> None:
    """Run ``step`` on a batch and commit its changes. On a commit conflict, retry against the latest snapshot."""
    for attempts_left in reversed(range(MAX_COMMIT_ATTEMPTS)):
        store.refresh()
        batch = MicroBatch(batch_df, store.tables, settings, dict(marks or {}))
        try:
            with short_lived_staging(store.spark):
                store.commit(*step(batch), marks=batch.marks)
            return
        except FileExistsError:
            if not attempts_left:
                raise


def upsert_streaming_aggregate(
    store: Store, table: str, agg_df: DataFrame, key: Sequence[str], feed: Feed
) -> DataFrame:
    """Sync a stored table with a streaming aggregate by upserting changed rows, and return the table."""

    def upsert_batch(batch: MicroBatch) -> list[Change]:
        return [Change.upsert(table, stage(batch.rows, store.spark), key)]

    run_stream(store, table, agg_df, upsert_batch, feed, mode="update")
    return read_or_empty(store.tables, table, agg_df.schema)


def read_or_empty(tables: Tables, table: str, schema: StructType) -> DataFrame:
    """Read a stream's output table, or return an empty DataFrame if no batch has created it yet."""
    return (
        tables.read(table)
        if table in tables.entries
        else create_parameter_table(tables.spark, [], schema)
    )


def read_pruned_by_keys(
    tables: Tables,
    table: str,
    df: DataFrame,
    key: Sequence[str],
    partition_by: str | None = None,
) -> DataFrame:
    """Read the stored rows whose key appears in ``df`` without a full scan. The result may include false positives.

    The scan is pruned to the partitions of ``df`` and, within those, to its ranges of the first key column.
    """
    if table not in tables.entries:
        return create_parameter_table(tables.spark, [], df.schema)
    if partition_by:
        (partitions,) = df.agg(collect_set(expr(partition_by).cast("string"))).first()
        candidates = tables.read(table, partitions=partitions)
    else:
        candidates = tables.read_near(table, df, key[0])
    return KeyFilter(df.select(*key)).narrow(candidates, key)


def unseen(
    tables: Tables,
    table: str,
    df: DataFrame,
    key: Sequence[str],
    partition_by: str | None = None,
) -> DataFrame:
    """Return the distinct rows of ``df`` whose key is not yet in the stored table, with no limit on lookback.

    Duplicates are combined map-side before the shuffle, so a heavily duplicated row does not cause skew.
    """
    return df.distinct().join(
        read_pruned_by_keys(tables, table, df, key, partition_by),
        list(key),
        "left_anti",
    )


def _with_trigger(writer: DataStreamWriter, feed: Feed) -> DataStreamWriter:
    return (
        writer.trigger(processingTime=feed.every)
        if feed.every
        else writer.trigger(availableNow=True)
    )


def _get_state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the state store defaults for keys the session has not set. A query copies them at startup."""
    return {
        key: value
        for key, value in STATE_STORE_CONF.items()
        if spark.conf.get(key, None) is None
    }

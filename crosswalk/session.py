"""Helpers for creating a Spark session, limiting task size and running actions concurrently."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Maximum file and shuffle input per bounded task. Rows in a hash table take about 15 times their Parquet size,
# so Spark's default of 128 MB would expand to gigabytes.
TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 2**20,
}

# These settings do not affect results, so the jobs also run on an externally created session.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # A cycle has more stages than fit in the default codegen cache, and most of them repeat.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "crosswalk", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended configuration and any overrides in ``conf``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**RECOMMENDED_CONF, **(conf or {})})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before adaptive coalescing."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def borrowed_conf(spark: SparkSession, conf: Mapping[str, str | int]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def bounded_tasks(
    spark: SparkSession, scanned: DataFrame | None = None
) -> Iterator[None]:
    """Cap task size so the task count scales with the input, for steps that hold a whole partition in memory.

    Queries that run or start in the block use ``TASK_BYTES`` or the session's limits, whichever is lower. Their
    shuffles use at least as many partitions as the scan of ``scanned``, which must not involve a shuffle.
    """
    overrides = {
        key: limit
        for key, limit in TASK_BYTES.items()
        if not _is_size_at_most(spark.conf.get(key, None), limit)
    }
    with borrowed_conf(spark, overrides):
        num_tasks = 0 if scanned is None else scanned.rdd.getNumPartitions()
        with borrowed_conf(
            spark,
            (
                {SHUFFLE_PARTITIONS: num_tasks}
                if num_tasks > get_shuffle_partitions(spark)
                else {}
            ),
        ):
            yield


def _is_size_at_most(size: str | None, max_bytes: int) -> bool:
    """Return whether ``size`` is a valid size string, such as ``8m``, no larger than ``max_bytes``."""
    match = re.fullmatch(r"(\d+)([kmgtp]?)b?", (size or "").strip().lower())
    return (
        bool(match)
        and int(match[1]) * 1024 ** "bkmgtp".index(match[2] or "b") <= max_bytes
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle.

    The threads inherit the caller's job group and tags, so cancelling the caller cancels them too.
    """
    if len(items) <= 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]

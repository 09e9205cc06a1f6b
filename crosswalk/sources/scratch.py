"""Intermediate results, kept in the folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from crosswalk.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_block_folder: ContextVar[str] = ContextVar("block_folder")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="crosswalk-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, for jobs with no explicit output location."""
    return files.qualify_path(spark, f"{get_shared_folder(spark)}/output-{uuid4().hex}")


def stage(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet and read them back. The files are kept until the application exits.

    Staging survives executor loss, truncates the lineage and gives the optimizer accurate size statistics. If given,
    ``spark`` is used for the read, which frees a micro-batch from the restrictions of its streaming session.
    """
    spark = spark or rows.sparkSession
    folder = f"{_block_folder.get(None) or _get_application_folder(spark, get_shared_folder(spark))}/{uuid4().hex}"
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def stage_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``rows`` and collect aggregate metrics during the write, avoiding a separate job.

    Metrics are observed in the final stage of the write, where Spark counts each task once even if it is retried.
    """
    observation = Observation()
    return (
        stage(
            rows.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        ),
        observation.get,
    )


@contextmanager
def short_lived_staging(spark: SparkSession) -> Iterator[None]:
    """Delete data staged in this context on exit, so that long-running jobs do not fill the disk."""
    with files.temporary_folder(spark, get_shared_folder(spark)) as folder:
        token = _block_folder.set(folder)
        try:
            yield
        finally:
            _block_folder.reset(token)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query in this context finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, previous_value)


@cache
def _get_application_folder(spark: SparkSession, parent: str) -> str:
    return files.make_temp_folder(spark, parent)

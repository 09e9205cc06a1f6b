"""A store's commit history: the tables changed by each commit, and row-level changes between versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, convert_timezone, lit

from crosswalk.sources import files
from crosswalk.sources.tables import MANIFESTS_DIR, load_commit


def store_history(spark: SparkSession, source: str) -> DataFrame:
    """Return each commit of a store, with its UTC timestamp and the tables it changed.

    Commits that changed the audit log correspond to apply runs.
    """
    manifest_reader = spark.read.schema("version bigint, changed array<string>").option(
        "pathGlobFilter", "*.json"
    )
    committed_at = convert_timezone(
        None, lit("UTC"), col("_metadata.file_modification_time")
    )
    return manifest_reader.json(f"{source}/{MANIFESTS_DIR}", multiLine=True).select(
        col("version").alias("commit"),
        committed_at.alias("committed_at"),
        array_join("changed", ",").alias("tables"),
    )


def table_changes(
    spark: SparkSession, source: str, table: str, first_commit: int, last_commit: int
) -> DataFrame:
    """Return net changes to providers, facilities or codes over an inclusive commit range, as before and after rows."""
    location = files.qualify_path(spark, str(source))
    return load_commit(spark, location, last_commit).changes_since(
        load_commit(spark, location, first_commit - 1), table
    )

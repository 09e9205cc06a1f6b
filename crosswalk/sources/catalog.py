"""Parquet tables bucketed and sorted by a join key, so that Spark can join them without a shuffle.

The optimizer only gets bucketing metadata from the catalog, which by default does not persist across sessions. Each
directory is therefore registered as an external table on its first read in a session, with a name derived from its path.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class BucketSpec(NamedTuple):
    """Bucketing layout: rows are hashed by ``key`` into ``files`` buckets and sorted by ``key`` within each."""

    key: str
    files: int


def get_catalog_table_name(path: str) -> str:
    """Return the table name for ``path`` in the current database."""
    return f"crosswalk_{hashlib.sha256(path.encode()).hexdigest()[:24]}"


def write_bucketed(df: DataFrame, path: str, spec: BucketSpec) -> None:
    """Write a bucketed table to a new directory. Repartition first, or every task would write a file per bucket."""
    writer = df.repartition(spec.files, spec.key).write.bucketBy(spec.files, spec.key)
    writer.sortBy(spec.key).saveAsTable(
        get_catalog_table_name(path), format="parquet", path=path
    )


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, spec: BucketSpec
) -> DataFrame:
    """Read a table written by ``write_bucketed`` in any session, registering it in the catalog if needed."""
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {get_catalog_table_name(path)} ({schema.toDDL()}) USING parquet"
        f" CLUSTERED BY ({spec.key}) SORTED BY ({spec.key}) INTO {spec.files} BUCKETS LOCATION '{escaped_path}'"
    )
    return spark.table(get_catalog_table_name(path))

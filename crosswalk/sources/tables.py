"""Read access to the tables at a location.

A location is either a plain folder with one ``<table>.parquet`` file or folder per table, or a store written by
jobs (see ``crosswalk.sources.store``). A store's latest manifest lists the Parquet folders that make up each
table, and a table is read in a single scan of those folders.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructField, StructType

from crosswalk.operators.diffs import compute_row_changes
from crosswalk.operators.literals import create_parameter_table
from crosswalk.operators.semi_joins import BloomFilter
from crosswalk.sources import files
from crosswalk.sources.buckets import (
    get_bucket_lower_bounds,
    find_buckets_for_rows,
    format_range_layout,
)
from crosswalk.sources.catalog import BucketSpec, read_bucketed
from crosswalk.sources.schemas import KEYED_TABLES, SCHEMAS

MANIFESTS_DIR = "_manifests"


@dataclass(frozen=True)
class TableFiles:
    """A table's entry in a manifest.

    Attributes:
        columns: DDL schema of all columns written to the table.
        base: A folder of unpartitioned rows, such as the original source table.
        partitions: The folders of each partition, keyed by partition name.
        partition_by: The SQL partition expression, or the key used for range partitioning.
        buckets: The number of partitions, if the table is range-partitioned.
        highest_id: The id high-water mark, if known to the last writer.
        outbox: Where the last writer stored inserted or updated rows for downstream streams.
        hashing: The fields of the ``BucketSpec`` that ``base`` was written with, if any.
    """

    columns: str
    base: str | None = None
    partitions: Mapping[str, Sequence[str]] = field(default_factory=dict)
    partition_by: str | None = None
    buckets: int = 0
    highest_id: int | None = None
    outbox: str | None = None
    hashing: Sequence[str | int] | None = None

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the folders that may contain rows of the given partitions (all partitions by default)."""
        names = self.partitions if partitions is None else partitions
        return [
            *filter(None, [self.base]),
            *(folder for name in names for folder in self.partitions.get(name, [])),
        ]

    def read(
        self,
        spark: SparkSession,
        schema: StructType | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read ``folders(partitions)`` with the given schema (all columns by default)."""
        schema = schema or StructType.fromDDL(self.columns)
        folders = self.folders(partitions)
        if self.hashing and folders == [self.base]:
            return read_bucketed(
                spark,
                self.base,
                StructType.fromDDL(self.columns),
                BucketSpec(*self.hashing),
            ).to(schema)
        return _read_folders(spark, folders, schema)

    def read_unshared(
        self, spark: SparkSession, schema: StructType, other: TableFiles
    ) -> DataFrame:
        """Read the folders not shared with another version of the table. Only their rows can differ."""
        return _read_folders(
            spark, sorted({*self.folders()} - {*other.folders()}), schema
        )

    def changes_since(
        self,
        spark: SparkSession,
        schema: StructType,
        previous: TableFiles,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return row changes (see ``compute_row_changes``) since a previous version, keyed on the first column.

        If ``keys_df`` lists the only keys that can differ, a Bloom filter drops nearly all other rows before the join.
        """
        old_df = previous.read_unshared(spark, schema, self)
        new_df = self.read_unshared(spark, schema, previous)
        if keys_df is not None:
            bloom_filter = BloomFilter(keys_df)
            old_df = bloom_filter.narrow(old_df, keys_df.columns)
            new_df = bloom_filter.narrow(new_df, keys_df.columns)
        return compute_row_changes(old_df, new_df, schema.names[:1])


@dataclass(frozen=True)
class Tables:
    """A point-in-time view of the tables at a location. Later commits are not visible.

    Attributes:
        spark: The session used to read the tables.
        entries: The manifest entry of each table.
        version: The commit version, or 0 for a plain folder.
        marks: Progress markers committed with the tables, such as a stream's last batch.
        source: The location the store was initialized from, if any.
    """

    spark: SparkSession
    entries: Mapping[str, TableFiles]
    version: int = 0
    marks: Mapping[str, Any] = field(default_factory=dict)
    source: str | None = None
    _highest_ids: dict[str, int] = field(
        default_factory=dict, init=False, compare=False
    )

    def read(
        self,
        table: str,
        *extra_fields: StructField,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a source table with its declared schema, or any other table with its stored schema.

        Args:
            table: The table name.
            extra_fields: Columns that jobs store alongside a source table's declared ones; null where not written.
            partitions: Prune the scan to these partitions. Unpartitioned rows are still read.
        """
        schema = (
            StructType([*SCHEMAS[table], *extra_fields]) if table in SCHEMAS else None
        )
        return self.entries[table].read(self.spark, schema, partitions)

    def read_near(
        self, table: str, keys_df: DataFrame, key: str, *extra_fields: StructField
    ) -> DataFrame:
        """Read a table, pruned to the buckets that cover ``keys_df`` if it is range-partitioned by ``key``."""
        entry = self.entries[table]
        if entry.partition_by != format_range_layout(key):
            return self.read(table, *extra_fields)
        return self.read(
            table,
            *extra_fields,
            partitions=find_buckets_for_rows(
                keys_df, key, get_bucket_lower_bounds(entry.partitions)
            ),
        )

    def changes_since(
        self, previous: Tables, table: str, *extra_fields: StructField
    ) -> DataFrame:
        """Return a master table's row changes since a previous version, reading only the folders that differ.

        Raises:
            ValueError: The table has no primary key to match rows on.
        """
        if table not in KEYED_TABLES:
            raise ValueError(
                f"Changed rows are known only for {', '.join(KEYED_TABLES)}"
            )
        schema = StructType([*SCHEMAS[table], *extra_fields])
        return self.entries[table].changes_since(
            self.spark, schema, previous.entries[table]
        )

    def commit_labelled(self, label: str) -> int | None:
        """Return the version of the latest commit with this label, if any. Jobs use it to detect completed steps."""
        return self.marks.get(get_label_marker(label))

    def highest_id(self, table: str) -> int:
        """Return a source table's id high-water mark, after which new ids are assigned; 0 for an empty table.

        The table is scanned only if the manifest does not record the value. Deleted rows still count, so ids are
        never reused.
        """
        if (recorded_id := self.entries[table].highest_id) is not None:
            return recorded_id
        if table not in self._highest_ids:
            self._highest_ids[table] = (
                self.read(table).agg(F.max(SCHEMAS[table].names[0])).collect()[0][0]
                or 0
            )
        return self._highest_ids[table]

    def id_if_present(self, table: str) -> Column:
        """Return the id column for a later version of the table, with null for ids assigned after this version."""
        row_id = col(SCHEMAS[table].names[0])
        return when(row_id <= self.highest_id(table), row_id)

    def manifest(self) -> dict[str, Any]:
        """Build the manifest from which ``load_commit`` restores these tables."""
        entries = {table: asdict(entry) for table, entry in self.entries.items()}
        return {
            "source": self.source,
            "version": self.version,
            "marks": dict(self.marks),
            "tables": entries,
        }


def get_label_marker(label: str) -> str:
    """Return the name of the marker that stores a labelled commit's version."""
    return f"commit of {label}"


def _read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else create_parameter_table(spark, [], schema)
    )


def get_table_path(folder: str, table: str) -> str:
    """Return the path of a table in a plain folder."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def get_manifest_path(location: str, version: int) -> str:
    """Return the path of a commit's manifest. Versions are consecutive, starting at 1."""
    return f"{location}/{MANIFESTS_DIR}/{version:010}.json"


def load_commit(spark: SparkSession, location: str, version: int) -> Tables:
    """Load the tables of the store at ``location`` as of ``version``. Version 0 is the store's initial state."""
    manifest = files.read_json(spark, get_manifest_path(location, version or 1))
    manifest = manifest if version else manifest["started_from"]
    entries = {
        table: TableFiles(**entry) for table, entry in manifest["tables"].items()
    }
    return Tables(spark, entries, version, manifest["marks"], manifest["source"])


def last_commit(spark: SparkSession, location: str) -> Tables | None:
    """Load the latest tables of the store at ``location``, or return None if it has no commits.

    The version is found by exponential search, which avoids listing a long commit history.
    """
    version, step = 0, 1
    while files.exists(spark, get_manifest_path(location, version + step)):
        version, step = version + step, step * 2
    while step := step // 2:
        version += step * files.exists(
            spark, get_manifest_path(location, version + step)
        )
    return load_commit(spark, location, version) if version else None


def open_tables(spark: SparkSession, location: str) -> Tables:
    """Open the latest tables of a store, or the tables in a plain folder."""
    location = files.qualify_path(spark, str(location))
    folder_entries = {
        table: TableFiles(schema.simpleString(), get_table_path(location, table))
        for table, schema in SCHEMAS.items()
    }
    return last_commit(spark, location) or Tables(spark, folder_entries)

"""Table change descriptions and the Spark writes that apply them.

Every write goes to a new folder, with one subfolder per partition. Updates are copy-on-write: only partitions that
contain affected rows are rewritten. In large partitions, only the rows that may change are shuffled.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import StructType

from crosswalk.operators.mutations import union_all
from crosswalk.operators.semi_joins import BloomFilter
from crosswalk.sources import files
from crosswalk.sources.buckets import (
    MIN_KEY,
    assign_bucket,
    get_bucket_lower_bounds,
    find_buckets_for_rows,
    compute_split_points,
    key_to_bigint,
    parse_range_key,
    format_range_layout,
)
from crosswalk.sources.catalog import BucketSpec, write_bucketed
from crosswalk.sources.tables import TableFiles

PARTITION_COLUMN = "part"

# Rows without a partition value go to a default partition shared by this many commits.
COMMITS_PER_PARTITION = 1_000

# A partition is compacted into one folder once it has this many folders.
FOLDERS_PER_PARTITION = 50

# Target bucket size. A bucket that exceeds twice this size is split on its next rewrite.
BUCKET_BYTES = 128 * 2**20

# Below this size, merging all existing rows is cheaper than filtering them by the changed keys first.
KEY_FILTER_THRESHOLD_BYTES = 4 * 2**20

MergeFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Change:
    """Rows to write to a table, and how to combine them with its existing rows.

    A change that assigns ids, or deletes rows that have one, must set the table's ``highest_id``. A new table is
    created with ``columns`` as its schema, which defaults to the schema of ``rows``.
    """

    table: str
    rows: DataFrame
    keeps_earlier: bool = True
    partition_by: str | None = None
    replaces: Collection[str] = ()
    key: Sequence[str] = ()
    merge: MergeFunction | None = None
    inserts: DataFrame | None = None
    columns: StructType | None = None
    hashing: BucketSpec | None = None
    highest_id: int | None = None
    differing: DataFrame | None = None

    @classmethod
    def overwrite(
        cls, table: str, rows: DataFrame, hashing: BucketSpec | None = None
    ) -> Change:
        """Overwrite the whole table with ``rows``."""
        return cls(table, rows, keeps_earlier=False, hashing=hashing)

    @classmethod
    def append(
        cls, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> Change:
        """Append ``rows``, partitioned by the SQL expression ``partition_by``."""
        return cls(table, rows, partition_by=partition_by)

    @classmethod
    def replace_partitions(
        cls, table: str, partitions: Collection[str], rows: DataFrame, partition_by: str
    ) -> Change:
        """Truncate the given partitions and append ``rows``."""
        return cls(table, rows, partition_by=partition_by, replaces=partitions)

    @classmethod
    def rewrite(
        cls,
        table: str,
        rows: DataFrame,
        key: Sequence[str],
        merge: MergeFunction,
        inserts: DataFrame | None = None,
    ) -> Change:
        """Rewrite the buckets that cover the keys of ``rows`` by applying ``merge`` to their existing rows.

        The first key column, an integer or timestamp, determines the bucket. ``inserts`` are rows whose keys exceed
        all existing keys, so they are appended without reading or rewriting any data. ``merge`` must leave existing
        rows with other keys unchanged, and is not guaranteed to receive them.
        """
        return cls(table, rows, key=key, merge=merge, inserts=inserts)

    @classmethod
    def replace_keys(cls, table: str, keys_df: DataFrame, rows: DataFrame) -> Change:
        """Delete existing rows that match ``keys_df`` and insert ``rows``, whose keys must all be in ``keys_df``."""

        def merge(existing_df: DataFrame) -> DataFrame:
            return union_all([rows, existing_df.join(keys_df, keys_df.columns, "anti")])

        return cls(
            table, keys_df, key=keys_df.columns, merge=merge, columns=rows.schema
        )

    @classmethod
    def upsert(cls, table: str, rows: DataFrame, key: Sequence[str]) -> Change:
        """Upsert ``rows`` by ``key``. The first key column determines the bucket."""
        return cls.rewrite(
            table,
            rows,
            key[:1],
            lambda existing_df: rows.unionByName(
                existing_df.join(rows, list(key), "anti")
            ),
        )

    def with_highest_id(self, highest_id: int | None) -> Change:
        """Return a copy that records ``highest_id`` as the table's id high-water mark."""
        return replace(self, highest_id=highest_id)

    def differing_only_in(self, keys_df: DataFrame) -> Change:
        """Return a copy of this overwrite that declares only rows matching ``keys_df`` may have changed."""
        return replace(self, differing=keys_df)

    def changed_keys(self, schema: StructType) -> DataFrame | None:
        """Return the keys that may be inserted, updated or deleted, cast to ``schema``, or None if unknown."""
        keys_df = self.differing
        if self.key:
            keys_df = union_all(
                df.select(*self.key)
                for df in (self.rows, self.inserts)
                if df is not None
            )
        if keys_df is None:
            return None
        return keys_df.select(
            *(col(name).cast(schema[name].dataType) for name in keys_df.columns)
        )


@dataclass(frozen=True)
class TableWriter:
    """Writes one table's new data folders under ``folder`` for commit ``version``."""

    spark: SparkSession
    folder: str
    version: int

    def write(self, change: Change, entry: TableFiles | None) -> TableFiles:
        """Write a change and return the manifest entry that makes it visible once committed."""
        if entry is None or not change.keeps_earlier:
            entry = TableFiles((change.columns or change.rows.schema).simpleString())
        if change.highest_id is not None:
            entry = replace(entry, highest_id=change.highest_id)
        if change.hashing:
            write_bucketed(change.rows, folder := self._new_folder(), change.hashing)
            return replace(entry, base=folder, hashing=list(change.hashing))
        if not change.keeps_earlier:
            return replace(entry, base=self.write_folder(change.rows))
        return (
            self._rewrite_buckets(change, entry)
            if change.key
            else self._add_rows(change, entry)
        )

    def write_folder(self, rows: DataFrame, *partition_columns: str) -> str:
        """Write ``rows`` to a new Parquet folder and return its path."""
        folder = self._new_folder()
        rows.write.parquet(folder, partitionBy=list(partition_columns) or None)
        return folder

    def merge_folders(self, entry: TableFiles, at_least: int) -> TableFiles:
        """Compact each partition with ``at_least`` or more folders into a single folder."""
        partitions = [
            name
            for name, folders in entry.partitions.items()
            if len(folders) >= at_least
        ]
        if not partitions:
            return entry
        without_base = replace(entry, base=None)
        df = union_all(
            without_base.read(self.spark, None, [name]).withColumn(
                PARTITION_COLUMN, lit(name)
            )
            for name in partitions
        )
        return self._put(entry, df, col(PARTITION_COLUMN), partitions, rebalance=False)

    def _new_folder(self) -> str:
        return f"{self.folder}/write=v{self.version}-{uuid4().hex}"

    def _add_rows(self, change: Change, entry: TableFiles) -> TableFiles:
        df = change.rows
        partition_expr = change.partition_by or entry.partition_by
        if key := parse_range_key(partition_expr):
            return self._rewrite_buckets(
                Change.rewrite(change.table, df, [key], df.unionByName), entry
            )
        default_partition = lit(f"commits_{self.version // COMMITS_PER_PARTITION}")
        partition_col = coalesce(
            expr(partition_expr or "NULL").cast("string"), default_partition
        )
        # If the table does not use this partitioning yet, repartition it once as part of the same write.
        if (change.replaces and entry.base) or (
            entry.partitions and entry.partition_by != partition_expr
        ):
            df = union_all(
                [
                    entry.read(self.spark).filter(
                        ~partition_col.isin(*change.replaces)
                    ),
                    df,
                ]
            )
            entry = replace(entry, base=None, partitions={}, buckets=0)
        rebalance = bool(partition_expr and not change.replaces)
        entry = self._put(
            replace(entry, partition_by=partition_expr),
            df,
            partition_col,
            change.replaces,
            rebalance,
        )
        return self.merge_folders(entry, FOLDERS_PER_PARTITION)

    def _rewrite_buckets(self, change: Change, entry: TableFiles) -> TableFiles:
        key = change.key[0]
        if entry.partition_by != format_range_layout(key):
            # Treat a table that is not yet range-partitioned by this key as one bucket, and split it as usual.
            entry = replace(
                entry, base=None, partitions={str(MIN_KEY): entry.folders()}
            )
        lower_bounds = get_bucket_lower_bounds(entry.partitions)
        affected_buckets = find_buckets_for_rows(change.rows, key, lower_bounds)
        affected_df, unaffected_dfs = self._sift(change, entry, affected_buckets)
        df = change.merge(affected_df)
        split_points = self._splits(entry, affected_buckets, key)
        if split_points:
            df = union_all([df, *unaffected_dfs])
            unaffected_dfs = []
        if change.inserts is not None:
            df = union_all([df, change.inserts])
            if self._size(entry, str(lower_bounds[-1])) >= BUCKET_BYTES:
                split_points += (
                    change.inserts.agg(F.min(key_to_bigint(df, key))).dropna().first()
                    or []
                )
        lower_bounds = get_bucket_lower_bounds([*lower_bounds, *split_points])
        bucket_col = assign_bucket(key_to_bigint(df, key), lower_bounds)
        entry = self._put(
            entry,
            df,
            bucket_col,
            affected_buckets,
            rebalance=len(lower_bounds) > 1,
            in_place=unaffected_dfs,
        )
        entry = replace(
            entry, partition_by=format_range_layout(key), buckets=len(entry.partitions)
        )
        return self.merge_folders(entry, FOLDERS_PER_PARTITION)

    def _sift(
        self, change: Change, entry: TableFiles, buckets: Collection[str]
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Split the rows in ``buckets`` into those to merge and those to copy unchanged."""
        df = entry.read(self.spark, partitions=buckets)
        folders = entry.folders(buckets)
        if not folders:
            # Spark optimizes away joins when it knows that one side is empty.
            return df.limit(0), []
        if files.get_size_in_bytes(self.spark, folders) < KEY_FILTER_THRESHOLD_BYTES:
            return df, []
        bloom_filter = BloomFilter(change.changed_keys(df.schema))
        return bloom_filter.narrow(df, change.key), [bloom_filter.rest(df, change.key)]

    def _splits(
        self, entry: TableFiles, buckets: Collection[str], key: str
    ) -> list[int]:
        """Return split points for a table's initial bucketing, or for any of ``buckets`` over twice the target size."""
        max_bytes = (
            2 * BUCKET_BYTES
            if entry.partition_by == format_range_layout(key)
            else BUCKET_BYTES
        )
        oversized = {
            name: size
            for name in buckets
            if (size := self._size(entry, name)) > max_bytes
        }
        if not oversized:
            return []
        split_points = compute_split_points(
            entry.read(self.spark, partitions=oversized),
            key,
            1 + sum(oversized.values()) // BUCKET_BYTES,
        )
        # Percentiles are rounded to doubles, which could move a split point into a bucket that is not being rewritten.
        lower_bounds = get_bucket_lower_bounds(entry.partitions)
        return [
            point
            for point in split_points
            if str(lower_bounds[bisect_right(lower_bounds, point) - 1]) in oversized
        ]

    def _size(self, entry: TableFiles, partition: str) -> int:
        return files.get_size_in_bytes(self.spark, entry.folders([partition]))

    def _put(
        self,
        entry: TableFiles,
        rows: DataFrame,
        partition_col: Column,
        replaced_partitions: Collection[str],
        rebalance: bool,
        in_place: Sequence[DataFrame] = (),
    ) -> TableFiles:
        """Write ``rows`` by partition, overwriting ``replaced_partitions``, and return the updated manifest entry.

        ``in_place`` holds additional rows that are read from their own partitions' files, so they are never rebalanced.
        """
        all_fields = [*StructType.fromDDL(entry.columns), *rows.schema]
        fields_by_name = {
            field.name: field for field in all_fields if field.name != PARTITION_COLUMN
        }
        rows = rows.withColumn(PARTITION_COLUMN, partition_col)
        # Rebalancing keeps the file count per partition low and spreads skewed partitions across tasks.
        rows = rows.hint("rebalance", PARTITION_COLUMN) if rebalance else rows
        copied_dfs = (df.withColumn(PARTITION_COLUMN, partition_col) for df in in_place)
        folder = self.write_folder(union_all([rows, *copied_dfs]), PARTITION_COLUMN)
        partitions = {
            name: list(entry.partitions[name])
            for name in sorted(entry.partitions.keys() - replaced_partitions)
        }
        for name in files.list_names(self.spark, folder):
            if name.startswith(f"{PARTITION_COLUMN}="):
                partitions.setdefault(
                    name.removeprefix(f"{PARTITION_COLUMN}="), []
                ).append(f"{folder}/{name}")
        return replace(
            entry,
            columns=StructType(list(fields_by_name.values())).simpleString(),
            partitions=partitions,
        )

"""Compact a store fragmented by repeated batch runs or a long-running stream."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from crosswalk.operators.literals import create_parameter_table
from crosswalk.sources import files
from crosswalk.sources.changes import PARTITION_COLUMN
from crosswalk.sources.schemas import TEXT, make_schema
from crosswalk.sources.store import FEEDS, open_store


def consolidate_store(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compact each partition that spans multiple directories into one, and return the unreferenced directories.

    Nothing is deleted. An operator can remove the returned directories provided that no job is writing, no reader
    needs an earlier version and no other store was initialized from an earlier version.
    """
    store = open_store(spark, source, output)
    store.publish(
        {
            table: store.writer(table).merge_folders(entry, 2)
            for table, entry in store.tables.entries.items()
        }
    )
    unreferenced = []
    for table, entry in store.tables.entries.items():
        referenced = {
            *entry.folders(),
            *store.tables.marks.get(f"{store.location}/{FEEDS}/{table}", []),
        }
        unreferenced += [
            (table, path)
            for path in _find_unreferenced_paths(
                spark, f"{store.location}/{table}", referenced
            )
        ]
    return create_parameter_table(
        spark, unreferenced, make_schema(table_name=TEXT, folder=TEXT)
    )


def _find_unreferenced_paths(
    spark: SparkSession, table_dir: str, referenced: set[str]
) -> Iterator[str]:
    """Yield fully unreferenced write directories, and the superseded partitions of partially referenced ones."""
    referenced_parents = set(map(posixpath.dirname, referenced))
    for name in files.list_names(spark, table_dir):
        if (write_dir := f"{table_dir}/{name}") in referenced_parents:
            partition_dirs = (
                f"{write_dir}/{child}"
                for child in files.list_names(spark, write_dir)
                if child.startswith(PARTITION_COLUMN)
            )
            yield from (path for path in partition_dirs if path not in referenced)
        elif write_dir not in referenced:
            yield write_dir

"""Helpers for writing source tables from lists of dicts and collecting results as Python values."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crosswalk.maintenance.edits import REMOVE, commit_edits
from crosswalk.operators.literals import create_parameter_table
from crosswalk.sources.schemas import SCHEMAS
from crosswalk.specs import build_spec_sql


def append_data_file(base_dir, table, rows):
    """Append one Parquet file to a table. Columns missing from a row are null."""
    table_dir = Path(base_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    filename = f"part-{len(list(table_dir.iterdir())):04}.parquet"
    # Spark ignores dot-prefixed files, so a running stream never reads a partially written file.
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table])),
        table_dir / f".{filename}",
    )
    (table_dir / f".{filename}").rename(table_dir / filename)


def write_tables(base_dir, rows_by_table):
    """Write all twelve tables, empty where no rows are given, and return the base directory."""
    for table in SCHEMAS:
        append_data_file(base_dir, table, rows_by_table.get(table, []))
    return str(base_dir)


def commit_row_edits(store, **rows_by_table):
    """Commit edits given as dicts. Columns missing from a row are null."""

    def create_edits_df(table):
        schema = StructType([*SCHEMAS[table]]).add(REMOVE, "boolean")
        return create_parameter_table(
            store.spark,
            [map(row.get, schema.names) for row in rows_by_table[table]],
            schema,
        )

    store.refresh()
    commit_edits(store, {table: create_edits_df(table) for table in rows_by_table})


def run_sql(source, sql):
    """Run a DuckDB query against a plain directory of Parquet tables."""
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(source, spec_name):
    """Run the named reference SQL file against the source tables."""
    return run_sql(source, build_spec_sql(spec_name))


def most_rows_in_a_task(rows):
    """Return the row count of the largest partition."""
    return max(to_multiset(rows.select(spark_partition_id())).values(), default=0)


def as_arrow(rows):
    return rows if isinstance(rows, pa.Table) else rows.toArrow()


def to_dicts(rows):
    """Convert a DataFrame or Arrow table to a list of dicts."""
    return as_arrow(rows).to_pylist()


def to_multiset(rows, without=()):
    """Convert a DataFrame or Arrow table to a multiset of tuples."""
    return Counter(
        tuple(row.values())
        for row in as_arrow(rows).drop_columns(list(without)).to_pylist()
    )


def assert_same_rows(actual, expected, without=()):
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual, expected = as_arrow(actual), as_arrow(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = to_multiset(actual, without)
    expected_rows = to_multiset(expected, without)
    assert (list(actual_rows - expected_rows), list(expected_rows - actual_rows)) == (
        [],
        [],
    )


def values(rows, *columns):
    """Return the given columns as one tuple per row, sorted by repr so that nulls can be compared."""
    return sorted(
        (tuple(row[name] for name in columns) for row in to_dicts(rows)), key=repr
    )

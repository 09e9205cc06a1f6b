"""Snapshots of the source tables, so that all jobs in a run read the same data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, inline, lit, struct
from pyspark.sql.types import StructField

from crosswalk.functions.text import width
from crosswalk.operators.mutations import union_all
from crosswalk.session import map_concurrently
from crosswalk.sources.catalog import BucketSpec
from crosswalk.sources.changes import Change
from crosswalk.sources.schemas import SCHEMAS, TEXT, find_schema_errors
from crosswalk.sources.store import Store, open_output
from crosswalk.sources.tables import Tables, last_commit, get_table_path

CATALOG_PREFIX = "catalog:"

# Join keys of the tables that every plan joins on provider id. Encounters and codes are excluded because they can
# be heavily skewed by provider, and Spark cannot split a bucketed file across tasks.
PROVIDER_KEYS = {
    "providers": "provider_id",
    "users": "user_id",
    "group_members": "user_id",
}

TableReader = Callable[[str], DataFrame]


class SchemaError(ValueError):
    """A source is missing a table or column, or has a column of the wrong type."""


def make_table_reader(spark: SparkSession, source: str) -> TableReader:
    """Return a reader that loads tables with their actual schemas from a folder, store or ``catalog:<database>``."""
    if source.startswith(CATALOG_PREFIX):
        return lambda table: spark.table(
            f"{source.removeprefix(CATALOG_PREFIX)}.{table}"
        )
    if latest_commit := last_commit(spark, source):
        return latest_commit.read
    return lambda table: spark.read.parquet(get_table_path(source, table))


def take_snapshot(
    store: Store, read_table: TableReader, buckets: int | None = None
) -> None:
    """Validate all twelve tables and copy them to the store in one commit, optionally bucketing the provider tables.

    Raises:
        SchemaError: Validation failed. The message lists every error, and nothing is written.
    """

    def validate_table(table: str) -> tuple[DataFrame | None, list[str]]:
        try:
            df = read_table(table)
        except AnalysisException as error:
            return None, [f"{table} cannot be read ({error.getCondition()})"]
        return df, find_schema_errors(table, df.schema)

    results = dict(
        zip(
            SCHEMAS,
            map_concurrently(store.spark, validate_table, list(SCHEMAS)),
            strict=True,
        )
    )
    if errors := [
        error for _, table_errors in results.values() for error in table_errors
    ]:
        raise SchemaError("; ".join(errors))
    snapshot_dfs = {
        table: df.select(SCHEMAS[table].names) for table, (df, _) in results.items()
    }
    bucket_specs = {
        table: BucketSpec(key, buckets)
        for table, key in PROVIDER_KEYS.items()
        if buckets
    }
    store.commit(
        *(
            Change.overwrite(table, df, bucket_specs.get(table))
            for table, df in snapshot_dfs.items()
        )
    )


def profile_columns(tables: Tables) -> DataFrame:
    """Profile each source column: row and null counts, plus blank count and maximum length for text columns."""

    def profile_column(field: StructField) -> Column:
        is_text = field.dataType == TEXT
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(field.name)).alias("null_count"),
            (
                count_if(width(field.name) == 0) if is_text else lit(None).cast("long")
            ).alias("blank_count"),
            (F.max(width(field.name)) if is_text else lit(None).cast("int")).alias(
                "max_length"
            ),
        )

    return union_all(
        tables.read(table)
        .agg(array(*map(profile_column, schema)).alias("columns"))
        .select(lit(table).alias("table_name"), inline("columns"))
        for table, schema in SCHEMAS.items()
    )


def snapshot_source_tables(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Copy the twelve source tables to a store for downstream jobs, and return their column profile.

    The snapshot becomes visible only once it is complete. If ``buckets`` is set, providers, users and group members
    are bucketed and sorted by provider id into that many files. Jobs can then join them without a shuffle, until an
    apply run rewrites the providers.
    """
    store = open_output(spark, output)
    take_snapshot(store, make_table_reader(spark, str(source)), buckets)
    return profile_columns(store.tables)

"""The work queue: one row per planned provider code change, pending until it has been applied.

A stored row populates either the PM columns or the Lab columns. An entry is the normalized form of that row,
with a ``family`` column and the family's values under common column names.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import StructField, StructType

from crosswalk.families import FAMILIES, PM, Family
from crosswalk.functions.clock import seconds_between
from crosswalk.functions.logic import first_match
from crosswalk.functions.text import fold_value, is_one_of
from crosswalk.operators.constraints import Constraints
from crosswalk.records.interfaces import get_value_by_family
from crosswalk.sources.changes import Change
from crosswalk.sources.schemas import SCHEMAS
from crosswalk.sources.tables import Tables

QUEUE = "mapping_queue"
QUEUE_COLUMNS = SCHEMAS[QUEUE].names

# The values of is_implemented.
PENDING = 0
DONE = 1

# The queue's required columns, and the maximum length of each text column in characters.
QUEUE_CONSTRAINTS = Constraints(
    required=["queue_id", "is_implemented", "created_at"],
    max_widths={
        "mapping_type": 50,
        "action_type": 50,
        "pm_internal_code": 120,
        "pm_external_code": 120,
        "pm_flag": 5,
        "lab_code": 60,
        "lab_flag": 5,
        "provider_hl7_id": 30,
        "facility_hl7_id": 30,
    },
)


def is_pending() -> Column:
    """Return whether a row has yet to be applied."""
    return col("is_implemented") == PENDING


def is_done() -> Column:
    """Return whether a row has been applied."""
    return col("is_implemented") == DONE


def build_pending_condition(families: Sequence[Family] = FAMILIES) -> str:
    """Build a SQL predicate for the families' pending rows. Plan and apply runs rewrite only these rows."""
    mapping_types = ", ".join(
        f"'{fold_value(family.mapping_type)}'" for family in families
    )
    return f"is_implemented = {PENDING} AND lower(rtrim(mapping_type)) IN ({mapping_types})"


def entries(queue_df: DataFrame) -> DataFrame:
    """Return the rows of known families, adding ``family, interface_id, code_id, code, internal_code, flag``."""

    def get_family_column(name: str) -> Column:
        return get_value_by_family(
            {f: col(f.queue_columns[name]) for f in FAMILIES if name in f.queue_columns}
        )

    family = first_match(
        {f.name: is_one_of("mapping_type", f.mapping_type) for f in FAMILIES}
    )
    return (
        queue_df.filter(is_one_of("mapping_type", *(f.mapping_type for f in FAMILIES)))
        .withColumn("family", family)
        .withColumns({name: get_family_column(name) for name in PM.queue_columns})
    )


def filter_interface_entries(queue_df: DataFrame) -> DataFrame:
    """Return the entries with a non-null ``interface_id``."""
    return entries(queue_df).filter(col("interface_id").isNotNull())


def filter_mapping_entries(queue_df: DataFrame) -> DataFrame:
    """Return the entries with a non-null ``interface_id`` and ``provider_id``."""
    return filter_interface_entries(queue_df).filter(col("provider_id").isNotNull())


def filter_pending_entries(
    queue_df: DataFrame, families: Sequence[Family] = FAMILIES
) -> DataFrame:
    """Return the entries that the next apply run will process for these families."""
    return entries(queue_df.filter(build_pending_condition(families)))


def read_pending(
    tables: Tables, families: Sequence[Family] = FAMILIES, table: str = QUEUE
) -> DataFrame:
    """Read a queue table's pending entries. A store partitions them separately, so history is not scanned."""
    return filter_pending_entries(
        tables.read(table, partitions=[_get_pending_partition(f) for f in families]),
        families,
    )


def build_queue_change(
    df: DataFrame, replacing: Sequence[Family] = (), table: str = QUEUE
) -> Change:
    """Build a change that adds rows to a queue table, overwriting all pending rows of the ``replacing`` families."""
    when_clauses = " ".join(
        f"WHEN {build_pending_condition([family])} THEN '{_get_pending_partition(family)}'"
        for family in FAMILIES
    )
    return Change.replace_partitions(
        table,
        [_get_pending_partition(f) for f in replacing],
        df,
        f"CASE {when_clauses} END",
    )


def _get_pending_partition(family: Family) -> str:
    return f"pending_{family.name}"


def to_queue_rows(
    df: DataFrame,
    updates: Mapping[str, Column] | None = None,
    *extra_fields: StructField,
) -> DataFrame:
    """Apply ``updates`` to entries and convert them back to the queue table's schema.

    Common columns are mapped to the columns of the entry's family. The other family's columns keep their
    existing values, and missing columns are filled with null. ``extra_fields`` are also retained.
    """
    existing_columns = set(df.columns)
    family_columns = {
        column: expr(
            f"IF(family = '{family.name}', {common_name}, {column if column in existing_columns else 'NULL'})"
        )
        for family in FAMILIES
        for common_name, column in family.queue_columns.items()
    }
    return (
        df.withColumns(dict(updates or {}))
        .withColumns(family_columns)
        .to(StructType([*SCHEMAS[QUEUE], *extra_fields]))
    )


def compute_turnaround_seconds() -> Column:
    """Return the seconds until a row was applied; null if not done or its timestamps are missing or out of order."""
    created_at = col("created_at")
    applied_at = col("modified_at")
    return when(
        is_done() & (applied_at >= created_at), seconds_between(created_at, applied_at)
    )

"""Change data capture (CDC): differences between table snapshots as before and after row images."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when
from pyspark.sql.types import StructType

from crosswalk.functions.logic import first_match
from crosswalk.operators.mutations import get_latest_per_key

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

# A change retracts its before image and adds its after image.
IMAGE_WEIGHTS = {"before": -1, "after": 1}


def build_change_schema(row_schema: StructType) -> StructType:
    """Return the output schema of ``compute_row_changes`` for the given row schema."""
    return (
        StructType()
        .add("change", "string")
        .add("before", row_schema)
        .add("after", row_schema)
    )


def compute_row_changes(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per changed key, with its ``change`` type and ``before`` and ``after`` images (null if absent).

    Keys must be unique and non-null. Values are compared with exact, null-safe equality.
    """
    before, after = col("before"), col("after")
    row_struct = struct(*old_df.columns)
    joined = old_df.select(*keys, row_struct.alias("before")).join(
        new_df.select(*keys, row_struct.alias("after")), list(keys), "full"
    )
    change_type = first_match({INSERT: before.isNull(), DELETE: after.isNull()}, UPDATE)
    return joined.filter(~before.eqNullSafe(after)).select(
        change_type.alias("change"), before, after
    )


def as_inserts(df: DataFrame) -> DataFrame:
    """Convert each row to an insert change record."""
    null_row = lit(None).cast(df.schema)
    return df.select(
        lit(INSERT).alias("change"),
        null_row.alias("before"),
        struct("*").alias("after"),
    )


def to_weighted_rows(changes: DataFrame) -> DataFrame:
    """Explode changes into rows with a ``weight`` of -1 for before images and 1 for after images.

    Summing the weights per distinct row gives the net effect of any number of changes, regardless of order.
    """
    images = (
        struct(col(image_col).alias("row"), lit(weight).alias("weight"))
        for image_col, weight in IMAGE_WEIGHTS.items()
    )
    return (
        changes.select(inline(array(*images)))
        .dropna(subset="row")
        .select("row.*", col("weight").cast("long"))
    )


def compute_count_deltas(
    changes: DataFrame, keys: Sequence[str], **conditions: Column
) -> DataFrame:
    """Compute the net change, per group, in the number of rows matching each condition.

    A row whose key changes is subtracted from its old group and added to the new one. All-zero groups are omitted.
    """
    weights = (
        when(condition, col("weight")).otherwise(0).alias(name)
        for name, condition in conditions.items()
    )
    return sum_counts_by_key(to_weighted_rows(changes).select(*keys, *weights), keys)


def sum_counts_by_key(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum non-key columns per key, e.g. stored counts and ``compute_count_deltas`` output. Drop all-zero groups."""
    count_cols = [name for name in counts.columns if name not in keys]
    totals = counts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    return totals.filter(" OR ".join(f"{name} <> 0" for name in count_cols))


def apply_row_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Apply upserts and deletes to ``target``, using the change with the highest ``order_col`` for each key."""
    keyed_changes = changes.select(
        *(coalesce("after", "before")[name].alias(name) for name in keys),
        "after",
        order_col,
    )
    upserts = (
        get_latest_per_key(keyed_changes, keys, order_col)
        .dropna(subset="after")
        .select("after.*")
    )
    return target.join(keyed_changes, list(keys), "left_anti").unionByName(upserts)

"""DataFrame equivalents of SQL ``UPDATE``, ``DELETE`` and ``INSERT`` that return the table's new state."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct, when

from crosswalk.functions.logic import is_not_true
from crosswalk.operators.joins import join_skewed


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, *aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``order_col`` per key, plus any ``aggregates`` over all of the key's rows.

    Uses an aggregation rather than a window, so each task shuffles one row per key regardless of version count.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), order_col).alias("_latest"), *aggregates
    )
    return latest.select(*keys, "_latest.*", *latest.columns[len(keys) + 1 :])


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows that match ``condition``. Rows where it evaluates to null are kept."""
    return df.filter(is_not_true(condition))


def update_from(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    unless: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Overwrite columns of matching target rows with the values in ``updates``, including nulls.

    ``updates`` must have one row per key. Its non-key columns are assigned; any missing from the target are
    added and are null on unmatched rows. All target rows with a matching key are updated. Null keys never match.
    ``unless`` receives the update as a struct and returns a predicate for rows to leave unchanged.
    """
    update_cols = [name for name in updates.columns if name not in keys]
    target_cols = set(target.columns)
    joined = join_skewed(
        target, updates.select(*keys, struct(*update_cols).alias("_new")), keys, "left"
    )
    if unless:
        joined = joined.withColumn(
            "_new", when(is_not_true(unless(col("_new"))), col("_new"))
        )
    select_exprs = {name: name for name in target.columns}
    for name in update_cols:
        select_exprs[name] = (
            f"IF(_new IS NULL, {name if name in target_cols else 'NULL'}, _new.{name}) AS {name}"
        )
    return joined.selectExpr(*select_exprs.values())

"""Joins that handle key skew on the left side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

MAX_INLINE_IDS = 1_000


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split a hot key of ``df`` across tasks.

    AQE splits a skewed partition only if both sides of the join come directly from a shuffle. A lookup that
    was just aggregated or joined on the same keys is not reshuffled, which silently disables skew handling.
    Wrapping its keys in an identity expression hides that partitioning from the planner. This is free when
    Spark broadcasts the lookup, and costs one shuffle of the lookup otherwise.

    AQE also skips skew handling if the next step groups by the same keys, so aggregate before this join, not after.
    """
    return df.join(
        lookup.withColumns({key: greatest(key, key) for key in keys}), list(keys), how
    )


def flag_matches(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key is in ``lookup``, without dropping or duplicating rows."""
    lookup_keys = lookup.select(*keys).distinct().withColumn(flag_col, lit(True))
    return join_skewed(df, lookup_keys, keys, "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def flag_matching_ids(
    df: DataFrame, lookup: DataFrame, id_col: str, flag_col: str
) -> DataFrame:
    """Flag rows like ``flag_matches``, optimized for a typically small set of ids filtered from a large table.

    Spark cannot tell that the set is small until it has shuffled ``df`` for the join, so the ids are counted
    first. Up to ``MAX_INLINE_IDS`` are inlined in an ``isin`` predicate; larger sets fall back to a join.
    """
    ids = [
        row[id_col] for row in lookup.select(id_col).limit(MAX_INLINE_IDS + 1).collect()
    ]
    if len(ids) > MAX_INLINE_IDS:
        return flag_matches(df, lookup, [id_col], flag_col)
    return df.withColumn(flag_col, col(id_col).isin(ids).eqNullSafe(True))

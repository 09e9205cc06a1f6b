"""Range partitioning for mutable tables. Each bucket covers a key range and is named after its lower bound.

Ids and timestamps increase over time, so recent rows cluster in the last buckets and the others stay unchanged.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    from_json,
    get,
    lit,
    percentile_approx,
    when,
)

from crosswalk.functions.clock import time_bucket
from crosswalk.sources.schemas import TIME

RANGE_LAYOUT_PREFIX = "ranges of "
MIN_KEY = -(2**63)

# Maximum split point error, as a fraction of the bucket size.
QUANTILE_RELATIVE_ERROR = 0.01


def format_range_layout(key: str) -> str:
    """Return the manifest layout string for a table range-partitioned by ``key``."""
    return f"{RANGE_LAYOUT_PREFIX}{key}"


def parse_range_key(layout: str | None) -> str | None:
    """Return the partition column from a layout string, or None if the table is not range-partitioned."""
    return (
        layout.removeprefix(RANGE_LAYOUT_PREFIX)
        if layout and layout.startswith(RANGE_LAYOUT_PREFIX)
        else None
    )


def key_to_bigint(df: DataFrame, key: str) -> Column:
    """Convert an integer or timestamp key to an order-preserving bigint, with nulls first."""
    numeric_key = (
        time_bucket(col(key), timedelta(seconds=1))
        if df.schema[key].dataType == TIME
        else col(key)
    )
    return coalesce(numeric_key.cast("long"), lit(MIN_KEY))


def get_bucket_lower_bounds(bucket_names: Iterable[str | int]) -> list[int]:
    """Return the sorted bucket lower bounds. The range of an emptied bucket merges into the preceding bucket."""
    return sorted({MIN_KEY, *map(int, bucket_names)})


def assign_bucket(numeric_key: Column, lower_bounds: list[int]) -> Column:
    """Return the name (lower bound) of the bucket containing the key, using binary search."""
    if len(lower_bounds) == 1:
        return lit(lower_bounds[0])
    bounds_array = from_json(lit(json.dumps(lower_bounds)), "array<bigint>")
    steps = lit([2**power for power in reversed(range(len(lower_bounds).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(bounds_array, index + step) <= numeric_key, index + step
        ).otherwise(index)

    return get(bounds_array, aggregate(steps, lit(0), advance))


def find_buckets_for_rows(
    df: DataFrame, key: str, lower_bounds: list[int]
) -> list[str]:
    """Return the names of the buckets containing the keys in ``df``. Skip the scan if only one bucket exists."""
    if len(lower_bounds) == 1:
        return [str(lower_bounds[0])]
    return [
        str(row[0])
        for row in df.select(assign_bucket(key_to_bigint(df, key), lower_bounds))
        .distinct()
        .collect()
    ]


def compute_split_points(df: DataFrame, key: str, num_buckets: int) -> list[int]:
    """Return key values that split ``df`` into ``num_buckets`` buckets of roughly equal size."""
    quantiles = expr(
        f"array({', '.join(f'{i / num_buckets}D' for i in range(1, num_buckets))})"
    )
    return (
        df.agg(
            percentile_approx(
                key_to_bigint(df, key),
                quantiles,
                round(num_buckets / QUANTILE_RELATIVE_ERROR),
            )
        ).first()[0]
        or []
    )

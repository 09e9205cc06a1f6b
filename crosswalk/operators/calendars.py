"""Helpers for building gap-free daily time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
)

from crosswalk.functions.clock import date_literal, truncate_to_day
from crosswalk.settings import DateRange


def clamp_to_date_range(timestamp_col: str, date_range: DateRange) -> Column:
    """Truncate a non-null timestamp to its date and clamp it to ``date_range``."""
    return least(
        greatest(truncate_to_day(timestamp_col), date_literal(date_range.start)),
        date_literal(date_range.end),
    )


def fill_missing_days(
    counts: DataFrame, keys: Sequence[str], date_col: str, date_range: DateRange
) -> DataFrame:
    """Return one row per key and date in ``date_range``, filling missing counts with 0.

    ``counts`` must have at most one row per key and date in the range, which bounds the size of each group.
    """
    measures = [name for name in counts.columns if name not in (*keys, date_col)]
    daily_values = try_element_at("_by_day", col(date_col))
    return (
        counts.groupBy(*keys)
        .agg(
            map_from_entries(collect_list(struct(date_col, struct(*measures)))).alias(
                "_by_day"
            )
        )
        .withColumn(
            date_col,
            explode(
                sequence(date_literal(date_range.start), date_literal(date_range.end))
            ),
        )
        .select(
            *keys,
            date_col,
            *(coalesce(daily_values[name], lit(0)).alias(name) for name in measures),
        )
    )

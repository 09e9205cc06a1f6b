"""Distinct counts of the keys that have an event in each of many overlapping date ranges.

Duplicating every event for each range that contains it would multiply the data. Instead, range membership is
stored as a bitmap in a few bigint columns. Bitmaps are merged with a bitwise OR, which Spark pre-aggregates in
every task, and are unpacked only after identical words have been grouped and counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    datediff,
    explode,
    expr,
    get,
    getbit,
    lit,
    posexplode,
    sequence,
)

from crosswalk.functions.clock import date_literal, truncate_to_day
from crosswalk.settings import DateRange

BITS_PER_WORD = 63


class RangeSets:
    """Bitmap-encoded sets of the given date ranges, which are indexed from 0.

    Attributes:
        span: The range from the earliest start to the latest end. Events outside it belong to no range.
    """

    def __init__(self, ranges: Sequence[DateRange]) -> None:
        self.span = DateRange(
            min(period.start for period in ranges), max(period.end for period in ranges)
        )
        self._words = {
            f"_ranges_from_{offset}": ranges[offset : offset + BITS_PER_WORD]
            for offset in range(0, len(ranges), BITS_PER_WORD)
        }

    def of_events(
        self, events_df: DataFrame, keys: Sequence[str], time_col: str
    ) -> DataFrame:
        """Return one row per key, with a bitmap of the ranges that contain the ``time_col`` of any of its events."""
        day_offset = datediff(truncate_to_day(time_col), date_literal(self.span.start))
        word_exprs = {}
        for word_col, ranges in self._words.items():
            daily_masks = (
                sum(
                    1 << bit
                    for bit, period in enumerate(ranges)
                    if period.start <= day <= period.end
                )
                for day in self.span.days()
            )
            word_exprs[word_col] = get(
                expr(f"array({', '.join(f'{mask}L' for mask in daily_masks)})"), "_day"
            )
        return self.merge(
            events_df.withColumn("_day", day_offset).withColumns(word_exprs), keys
        )

    def merge(self, bitmaps_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per key, with the union of its bitmaps."""
        return bitmaps_df.groupBy(*keys).agg(
            *(bit_or(word_col).alias(word_col) for word_col in self._words)
        )

    def count(
        self, bitmaps_df: DataFrame, keys: Sequence[str], output_col: str
    ) -> DataFrame:
        """Count the rows whose bitmap contains each range, per key and ``range_no``. Zero counts are omitted."""
        return (
            bitmaps_df.select(
                *keys, posexplode(array(*self._words)).alias("_word", "_bits")
            )
            .groupBy(*keys, "_word", "_bits")
            .count()
            .withColumn("_bit", explode(sequence(lit(0), lit(BITS_PER_WORD - 1))))
            .filter(getbit("_bits", "_bit") == 1)
            .groupBy(
                *keys, (col("_word") * BITS_PER_WORD + col("_bit")).alias("range_no")
            )
            .agg(F.sum("count").alias(output_col))
        )

"""Skew-tolerant window functions: ranks, running sums, and the previous or next value.

A standard window sorts each group in one task, so a group with a third of the rows takes as long as a third of
the job on one core. Here a large group is range-partitioned into slices at sampled split points. Each slice is
windowed independently, and one summary row per slice propagates the result across slice boundaries. Sampling
affects only how the work is distributed; the result is identical to that of the standard window.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    last,
    lit,
    max_by,
    min_by,
    rand,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from crosswalk.session import get_shuffle_partitions
from crosswalk.sources.scratch import stage

# Sample one split point per this many rows, up to a limit based on the number of shuffle partitions.
ROWS_PER_SLICE = 10_000
SPLIT_POINTS_PER_PARTITION = 8
MAX_SPLIT_POINTS = 50_000

# A group with this many samples fills about one shuffle partition or more; a small one won't reach it by chance.
LARGE_GROUP_MIN_SAMPLES = SPLIT_POINTS_PER_PARTITION

# For large shuffles, the samples are first downsampled using one task per this many partitions.
PARTITIONS_PER_DOWNSAMPLE_TASK = 100


class WindowMeasure(Protocol):
    """A window function that can be computed per slice and then combined. ``name`` is its input column."""

    value: Column

    def within(self, name: str, window: WindowSpec) -> Column:
        """Compute the partial result within the row's own slice."""

    def summary(self, name: str, position: Column) -> Column:
        """Aggregate a slice into the value that other slices need."""

    def carry(self, name: str, slice_window: WindowSpec) -> Column:
        """Compute a slice's carry-over from the summaries of the group's other slices."""

    def combine(self, partial_result: Column, carry_over: Column) -> Column:
        """Combine the partial result and the carry-over into the final result."""


@dataclass(frozen=True)
class PreviousValue:
    """The last non-null value among the preceding rows of the group."""

    value: Column

    def within(self, name: str, window: WindowSpec) -> Column:
        return last(name, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def summary(self, name: str, position: Column) -> Column:
        return max_by(name, when(col(name).isNotNull(), position))

    def carry(self, name: str, slice_window: WindowSpec) -> Column:
        return self.within(name, slice_window)

    def combine(self, partial_result: Column, carry_over: Column) -> Column:
        return coalesce(partial_result, carry_over)


@dataclass(frozen=True)
class NextValue:
    """The first non-null value among the following rows of the group."""

    value: Column

    def within(self, name: str, window: WindowSpec) -> Column:
        # Use lead because an unbounded following frame would be re-evaluated for every row.
        return expr(f"lead(`{name}`) IGNORE NULLS").over(window)

    def summary(self, name: str, position: Column) -> Column:
        return min_by(name, when(col(name).isNotNull(), position))

    def carry(self, name: str, slice_window: WindowSpec) -> Column:
        return self.within(name, slice_window)

    def combine(self, partial_result: Column, carry_over: Column) -> Column:
        return coalesce(partial_result, carry_over)


@dataclass(frozen=True)
class RunningSum:
    """The cumulative sum of a non-null value within the group, including the current row."""

    value: Column

    def within(self, name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def summary(self, name: str, position: Column) -> Column:
        return F.sum(name)

    def carry(self, name: str, slice_window: WindowSpec) -> Column:
        return F.sum(name).over(slice_window.rowsBetween(Window.unboundedPreceding, -1))

    def combine(self, partial_result: Column, carry_over: Column) -> Column:
        return partial_result + coalesce(carry_over, lit(0))


def row_number() -> RunningSum:
    """Return a measure that numbers the rows of a group from 1, as a bigint."""
    return RunningSum(lit(1))


def sample_split_points(rows: DataFrame) -> DataFrame:
    """Randomly sample rows as candidate split points for ``OrderedGroups``."""
    return rows.filter(rand(seed=0) < 1 / ROWS_PER_SLICE)


class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by the ``order`` columns, ascending with nulls first.

    The constructor reads ``samples_df`` once to detect large groups. Build it with ``sample_split_points``, from the
    rows to be windowed or a cheaper DataFrame with a similar key distribution, such as the same rows before a join.
    It is not read if the caller passes the row count of the ``largest`` group and that count is small.
    """

    def __init__(
        self,
        samples_df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        largest: float = math.inf,
    ) -> None:
        self._draws = samples_df
        self._keys = list(keys)
        self._order = list(order)
        all_groups_small = largest < LARGE_GROUP_MIN_SAMPLES * ROWS_PER_SLICE
        self._cuts, self._most_cuts = (
            (None, 0) if all_groups_small else self._choose_cuts()
        )

    def divided_by(self, key: str) -> OrderedGroups:
        """Return groups with an additional key and the same ordering. Skip skew detection if no group was large."""
        samples_df = self._draws.limit(0) if self._cuts is None else self._draws
        return OrderedGroups(samples_df, [*self._keys, key], self._order)

    def scan(
        self,
        rows: DataFrame,
        *,
        cheap_to_reread: bool = False,
        **measures: WindowMeasure,
    ) -> DataFrame:
        """Add one column per measure.

        With large groups the input is read twice, so it is staged first unless ``cheap_to_reread`` is set.
        """
        input_cols = {name: measure.value for name, measure in measures.items()}
        if self._cuts is None:
            return self._windowed(rows.withColumns(input_cols), self._keys, measures)

        rows = (rows if cheap_to_reread else stage(rows)).withColumns(input_cols)
        result_cols = {
            name: measure.combine(col(name), col(f"_carried.{name}"))
            for name, measure in measures.items()
        }
        # There are at most two slices per split point, so the broadcast is bounded by MAX_SPLIT_POINTS.
        return (
            self._windowed(
                self._sliced(rows, "left"), [*self._keys, "_slice"], measures
            )
            .withColumn("_group", struct(*self._keys))
            .join(
                broadcast(self._carried(rows, measures)), ["_slice", "_group"], "left"
            )
            .withColumns(result_cols)
            .select(rows.columns)
        )

    def _windowed(
        self, rows: DataFrame, keys: list[str], measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self._order)
        return rows.withColumns(
            {name: measure.within(name, window) for name, measure in measures.items()}
        )

    def _choose_cuts(self) -> tuple[DataFrame | None, int]:
        """Return the sorted split points of each large group, and the maximum number in any group.

        Groups are identified by a struct of their keys, which makes the join key null-safe.
        """
        spark = self._draws.sparkSession
        num_partitions = get_shuffle_partitions(spark)
        samples_df = self._draws.select(
            struct(*self._keys).alias("_group"), struct(*self._order).alias("_cut")
        )
        samples_df = samples_df.withColumn("_turn", rand(seed=-1))
        if (
            num_downsample_tasks := num_partitions // PARTITIONS_PER_DOWNSAMPLE_TASK
        ) > 1:
            samples_df = samples_df.repartition(num_downsample_tasks)
        sample = (
            samples_df.orderBy("_turn")
            .limit(min(MAX_SPLIT_POINTS, SPLIT_POINTS_PER_PARTITION * num_partitions))
            .toArrow()
        )
        max_group_samples = max(
            Counter(map(repr, sample["_group"].to_pylist())).values(), default=0
        )
        if max_group_samples < LARGE_GROUP_MIN_SAMPLES:
            return None, 0
        grouped_samples = spark.createDataFrame(sample, samples_df.schema).groupBy(
            "_group"
        )
        split_points_df = grouped_samples.agg(
            sort_array(collect_list("_cut")).alias("_cuts")
        )
        return (
            split_points_df.filter(size("_cuts") >= LARGE_GROUP_MIN_SAMPLES),
            max_group_samples,
        )

    def _sliced(self, rows: DataFrame, how: str) -> DataFrame:
        """Add ``_slice``, the number of the group's split points at or before the row, found by binary search."""
        sort_key = struct(*self._order)
        slice_index = col("_slice")
        rows = rows.withColumns({"_group": struct(*self._keys), "_slice": lit(0)})
        rows = rows.join(broadcast(self._cuts), "_group", how)
        for power in reversed(range(self._most_cuts.bit_length())):
            candidate = slice_index + 2**power
            rows = rows.withColumn(
                "_slice",
                when(get("_cuts", candidate - 1) <= sort_key, candidate).otherwise(
                    slice_index
                ),
            )
        # The optimizer inlines a join key's full expression, which triples with each step. A generator blocks that.
        return rows.drop("_cuts").withColumn("_slice", explode(array(slice_index)))

    def _carried(
        self, rows: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        """Compute each measure's carry-over for every slice of the groups that have split points."""
        all_slices_df = self._cuts.select(
            "_group", explode(sequence(lit(0), size("_cuts"))).alias("_slice")
        )
        slice_window = Window.partitionBy("_group").orderBy("_slice")
        sort_key = struct(*self._order)
        carry_overs = struct(
            *(
                measure.carry(name, slice_window).alias(name)
                for name, measure in measures.items()
            )
        )
        return (
            self._sliced(rows.dropna("all", subset=list(measures)), "inner")
            .unionByName(all_slices_df, allowMissingColumns=True)
            .groupBy("_slice", "_group")
            .agg(
                *(
                    measure.summary(name, sort_key).alias(name)
                    for name, measure in measures.items()
                )
            )
            .select("_slice", "_group", carry_overs.alias("_carried"))
        )

"""Semi-join reduction: prefilter a large table to the rows that may match a set of keys, before any shuffle.

Two filters run in sequence. Range predicates on the first key column are pushed down to the scan, where Parquet skips
row groups and pages outside them. A Bloom filter then drops nearly all remaining non-matching rows map-side. Neither
has false negatives, so an exact join on the filtered rows gives the same result as joining the full table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, bitwise_not, broadcast, col, expr, shiftright

# The number of histogram bins for the first key column, and the maximum number of ranges covering the non-empty ones.
HISTOGRAM_BINS = 4096
MAX_RANGES = 32

# A narrower gap between keys is too small to skip a Parquet page.
MIN_GAP = 4096

# Each key sets this many bits in one 64-bit word of the filter, for a false positive rate of about 1 in 200.
BITS_PER_KEY = 5
KEYS_PER_WORD = 4

# The filter is broadcast, so its size is capped. No filter is built if there are enough keys to saturate it.
MAX_WORDS = 1 << 22
MAX_KEYS_PER_WORD = 16


class BloomFilter:
    """A bounded-size Bloom filter over ``keys_df``, which is read several times. Matching is null-safe."""

    def __init__(self, keys_df: DataFrame, count: int | None = None) -> None:
        count = keys_df.count() if count is None else count
        self._words = min(MAX_WORDS, 1 + count // KEYS_PER_WORD)
        self._filter = None
        if count <= MAX_WORDS * MAX_KEYS_PER_WORD:
            word_index, mask = self._place(keys_df.columns)
            self._filter = keys_df.groupBy(word_index.alias("_word")).agg(
                bit_or(mask).alias("_bits")
            )

    def narrow(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return all rows whose ``key`` matches, plus a few false positives. Key types must match the filter's."""
        return rows if self._filter is None else self._join(rows, key, "left_semi")

    def rest(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return exactly the rows that ``narrow`` filters out."""
        return (
            rows.limit(0)
            if self._filter is None
            else self._join(rows, key, "left_anti")
        )

    def _join(self, rows: DataFrame, key: Sequence[str], how: str) -> DataFrame:
        word_index, mask = self._place(key)
        # Join conditions get no subexpression elimination, so referencing the mask twice would double the hashing.
        all_bits_set = (word_index == col("_word")) & (
            bitwise_not("_bits").bitwiseAND(mask) == 0
        )
        return rows.join(broadcast(self._filter), all_bits_set, how)

    def _place(self, key: Sequence[str]) -> tuple[Column, Column]:
        """Return a key's word index, from the high half of its hash, and its bitmask, from the low half."""
        hash_sql = f"xxhash64({', '.join(key)})"
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {6 * n}) & 63))"
            for n in range(BITS_PER_KEY)
        )
        return expr(f"shiftrightunsigned({hash_sql}, 32) % {self._words}"), expr(
            mask_sql
        )


class KeyFilter:
    """A bounded-size range and Bloom filter. ``keys_df`` is read several times and needs an integer first column."""

    def __init__(self, keys_df: DataFrame) -> None:
        range_col = keys_df.columns[0]
        count, min_key, max_key = keys_df.agg(
            F.count(range_col), F.min(range_col), F.max(range_col)
        ).first()
        self.ranges = (
            _compute_covering_ranges(keys_df, range_col, min_key, max_key)
            if count
            else []
        )
        self._bloom = BloomFilter(keys_df, count)

    def narrow(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return all rows whose ``key`` matches, plus a few false positives. Key types must match the filter's."""
        range_predicate = " OR ".join(
            f"{key[0]} >= {low} AND {key[0]} <= {high}" for low, high in self.ranges
        )
        return (
            self._bloom.narrow(rows.filter(range_predicate), key)
            if range_predicate
            else rows.filter("false")
        )


def _compute_covering_ranges(
    keys_df: DataFrame, number: str, lowest: int, highest: int
) -> list[tuple[int, int]]:
    """Return ranges covering every value of a column, split at the widest gaps so outliers do not widen them."""
    if highest - lowest < MIN_GAP:
        return [(lowest, highest)]
    bin_id = shiftright(number, ((highest - lowest) // HISTOGRAM_BINS).bit_length())
    bin_bounds_df = (
        keys_df.dropna(subset=number).groupBy(bin_id).agg(F.min(number), F.max(number))
    )
    bins = sorted(row[1:] for row in bin_bounds_df.collect())
    gaps = sorted(
        ((bins[index][0] - bins[index - 1][1], index) for index in range(1, len(bins))),
        reverse=True,
    )
    starts = [
        0,
        *sorted(index for gap, index in gaps[: MAX_RANGES - 1] if gap >= MIN_GAP),
    ]
    return [
        (bins[start][0], bins[end - 1][1])
        for start, end in zip(starts, [*starts[1:], len(bins)], strict=True)
    ]

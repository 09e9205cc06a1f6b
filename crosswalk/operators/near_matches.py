"""Fuzzy matching of rows within Levenshtein distance 1, without comparing all pairs.

Each string is expanded into patterns by replacing one character with a wildcard or inserting a wildcard at
one position. Two distinct strings share a pattern if and only if they differ by one insertion, deletion or
substitution, so joining on the pattern produces no false negatives or false positives.

Spark estimates exploded data to be as small as its input and would broadcast it. Joins on exploded rows
therefore use a hint to force a sort-merge join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    left,
    length,
    levenshtein,
    lit,
    pmod,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from crosswalk.operators.joins import join_skewed
from crosswalk.session import get_shuffle_partitions
from crosswalk.sources.scratch import stage

# Rows with the same text are salted into buckets of about this size, each with its own join key.
ROWS_PER_SALT_BUCKET = 256


def find_pairs_within_one_edit(
    rows: DataFrame, block: Sequence[str], text: str, id_col: str
) -> DataFrame:
    """Find all row pairs that share the blocking key ``block`` and whose ``text`` differs by at most one edit.

    Returns ``low`` and ``high``, the two rows as structs ordered by their unique ``id_col``, and
    ``distance``, 0 or 1. Cost scales with the number of input rows and matched pairs, not with block size.
    """
    keys = [text, *block]
    row_count = count("*")
    num_salt_buckets = (
        ceil(row_count / ROWS_PER_SALT_BUCKET).cast("int").alias("shares")
    )
    texts = stage(
        rows.groupBy(*keys).agg(
            F.min(id_col).alias("text_id"), row_count.alias("holders"), num_salt_buckets
        )
    )
    exact_matches = texts.filter(col("holders") > 1).select(
        *keys, "shares", col(text).alias("other_text")
    )
    matches = stage(
        exact_matches.unionByName(_find_one_edit_text_pairs(texts, block, text))
    )

    row_struct = struct(*rows.columns)
    left_df = join_skewed(
        rows.select(*keys, row_struct.alias("one")), matches, keys
    ).withColumn("share", pmod(F.hash(f"one.{id_col}"), col("shares")))
    right_df = rows.select(
        *block, col(text).alias("other_text"), row_struct.alias("other")
    )
    right_df = join_skewed(right_df, matches, ["other_text", *block]).withColumn(
        "share", explode(sequence(lit(0), col("shares") - 1))
    )
    # This join has small inputs but can fan out heavily. An explicit partition count prevents AQE coalescing.
    join_keys = [*keys, "other_text", "share"]
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    left_df, right_df = (
        df.repartition(num_partitions, *join_keys) for df in (left_df, right_df)
    )
    ids_in_order = col(f"one.{id_col}") < col(f"other.{id_col}")
    texts_differ = col(text) != col("other_text")
    return (
        left_df.join(right_df.hint("merge"), join_keys)
        .filter(texts_differ | ids_in_order)
        .select(
            when(ids_in_order, col("one")).otherwise(col("other")).alias("low"),
            when(ids_in_order, col("other")).otherwise(col("one")).alias("high"),
            texts_differ.cast("int").alias("distance"),
        )
    )


def _find_one_edit_text_pairs(
    texts: DataFrame, block: Sequence[str], text: str
) -> DataFrame:
    """Return the unique pairs of texts at edit distance 1 within each block, with the second as ``other_text``."""
    multi_text_blocks = texts.groupBy(*block).count().filter(col("count") > 1)
    value, position = col(text), col("place")
    # Only a hash and an id are shuffled, so longer strings increase the row count but not the row size.
    pattern_hashes = (
        xxhash64(
            *block, position, left(value, position), substr(value, position + offset)
        )
        for offset in (1, 2)
    )
    patterns = (
        join_skewed(texts, multi_text_blocks, block, "left_semi")
        .withColumn("place", explode(sequence(lit(0), length(value))))
        .select("text_id", explode(array(*pattern_hashes)).alias("pattern"))
    )
    candidates = (
        patterns.join(
            patterns.withColumnRenamed("text_id", "other_id").hint("merge"), "pattern"
        )
        .filter(col("text_id") < col("other_id"))
        .drop("pattern")
        .distinct()
    )
    # Verify the blocking key and the actual edit distance to rule out hash collisions.
    other_texts = texts.select(
        col("text_id").alias("other_id"), *block, value.alias("other_text")
    )
    return (
        candidates.join(texts, "text_id")
        .join(other_texts, ["other_id", *block])
        .filter(levenshtein(value, "other_text", 1) == 1)
        .select(text, *block, "shares", "other_text")
    )

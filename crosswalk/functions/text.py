"""Text comparison helpers that match the records system's collation.

Comparisons ignore case and trailing spaces; accents, leading spaces and other whitespace are significant. Values are
normalized only for comparison and are always stored and displayed unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, length, lower, rtrim, when


def fold(text: Column | str) -> Column:
    """Normalize a string column for comparison by trimming trailing spaces and lowercasing."""
    return lower(rtrim(text))


def fold_value(value: str) -> str:
    """Apply the same normalization as ``fold`` to a config value."""
    return value.rstrip(" ").lower()


def text_equals(left: Column | str, right: Column | str) -> Column:
    """Check whether two columns are equal after normalization; null if either is null."""
    return fold(left) == fold(right)


def text_differs(left: Column | str, right: Column | str) -> Column:
    """Check whether two columns differ after normalization, using a null-safe comparison."""
    return ~fold(left).eqNullSafe(fold(right))


def is_one_of(text: Column | str, *values: str) -> Column:
    """Check whether the text matches any of ``values`` after normalization; null for null input."""
    return fold(text).isin([fold_value(value) for value in values])


def has_prefix(text: Column | str, prefix: str) -> Column:
    """Check whether the text starts with ``prefix``, ignoring case; null for null input."""
    return lower(text).startswith(prefix.lower())


def width(text: Column | str) -> Column:
    """Return the length in code points, excluding trailing spaces."""
    return length(rtrim(text))


def blank_to_null(text: str) -> Column:
    """Replace empty or space-only strings with null, leaving other values untrimmed."""
    return when(rtrim(text) != "", col(text))

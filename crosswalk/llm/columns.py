"""Text column expressions, and helpers for passing input columns through an operator without name collisions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    trim,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Appended to duplicate column names to make them unique when packed.
DUPLICATE_NAME_SUFFIX = "\N{INFORMATION SEPARATOR ONE}"


def sanitize_text(text_col: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(text_col).cast("string")), lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace into an array of words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def normalize_whitespace(text: Column) -> Column:
    """Collapse whitespace runs to one space and trim. The pattern skips single spaces for speed."""
    return trim(
        regexp_replace(text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " ")
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), func)[0]


def make_names_unique(names: Sequence[str], suffix: str) -> list[str]:
    """Append ``suffix`` to each repeat of an earlier name until it is unique, comparing case-insensitively."""
    input_names = {name.lower() for name in names}
    unique_names = {}
    for name in names:
        if name.lower() in unique_names:
            while name.lower() in input_names or name.lower() in unique_names:
                name += suffix
        unique_names[name.lower()] = name
    return list(unique_names.values())


def pack_input_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct to avoid name collisions, and add the given working columns."""
    df = df.toDF(*make_names_unique(df.columns, DUPLICATE_NAME_SUFFIX))
    return df.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in working_cols.items()),
    )


def unpack(packed_df: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the input columns and add the result columns. A result replaces all input columns of the same name."""
    # Compute the results first, or Spark might resolve their column references against the input columns.
    results_df = packed_df.select(
        "row", *(value.alias(f"result {name}") for name, value in result_cols.items())
    )
    result_names = {name.lower() for name in result_cols}
    columns = {}
    for field in packed_df.schema["row"].dataType.names:
        name = field.rstrip(DUPLICATE_NAME_SUFFIX)
        columns[name.lower() if name.lower() in result_names else field] = col("row")[
            field
        ].alias(name)
    columns |= {
        name.lower(): col(f"`result {name}`").alias(name) for name in result_cols
    }
    return results_df.select(*columns.values())


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    packed_df = pack_input_columns(df, result=struct_col)
    return unpack(
        packed_df,
        **{
            name: col("result")[name]
            for name in packed_df.schema["result"].dataType.names
        },
    )

"""Provider and facility codes. All versions are retained; the one with the highest id is current."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from crosswalk.families import (
    FACILITY_FLAG,
    FAMILIES,
    MAPPING_KEY,
    PROVIDER_FLAG,
    Family,
)
from crosswalk.functions.logic import first_match
from crosswalk.functions.text import is_one_of
from crosswalk.operators.mutations import get_latest_per_key, union_all
from crosswalk.sources.tables import Tables

ITEM_KEY = ["item_id", "flag", "interface_id", "family"]
ITEM_FLAGS = (PROVIDER_FLAG, FACILITY_FLAG)


def normalize_item_flag(flags: Sequence[str] = ITEM_FLAGS) -> Column:
    """Return a row's ``flag`` in canonical form, or null if it matches none of ``flags``."""
    return first_match({flag: is_one_of("flag", flag) for flag in flags})


def is_code_version(flags: Sequence[str] = ITEM_FLAGS) -> Column:
    """Return whether a code row matches one of ``flags`` and has non-null interface and item ids."""
    return (
        is_one_of("flag", *flags)
        & col("interface_id").isNotNull()
        & col("item_id").isNotNull()
    )


def to_common_schema(
    code_rows: DataFrame, family: Family, *extra_columns: Column | str
) -> DataFrame:
    """Project a family's code rows onto the schema shared by both families, leaving values unchanged."""
    internal_code_column = family.code_columns.get("internal_code")
    return code_rows.select(
        lit(family.name).alias("family"),
        "code_id",
        "interface_id",
        "item_id",
        col(family.code_columns["code"]).alias("code"),
        (
            col(internal_code_column)
            if internal_code_column
            else lit(None).cast("string")
        ).alias("internal_code"),
        "flag",
        *extra_columns,
    )


def read_code_rows(tables: Tables, families: Sequence[Family] = FAMILIES) -> DataFrame:
    """Read and union the families' code tables in the common schema."""
    return union_all(
        to_common_schema(tables.read(family.code_table), family) for family in families
    )


def filter_code_versions(
    code_rows: DataFrame, flags: Sequence[str] = ITEM_FLAGS
) -> DataFrame:
    """Filter to rows that are versions of an item's code and normalize ``flag``."""
    return code_rows.filter(is_code_version(flags)).withColumn(
        "flag", normalize_item_flag(flags)
    )


def read_code_versions(
    tables: Tables,
    families: Sequence[Family] = FAMILIES,
    flags: Sequence[str] = ITEM_FLAGS,
) -> DataFrame:
    """Read all provider and facility code versions, without checking that the referenced interface or item exists."""
    return filter_code_versions(read_code_rows(tables, families), flags)


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version per interface and item, with the version count in ``versions``."""
    latest_versions = get_latest_per_key(
        versions, ITEM_KEY, "code_id", count("*").alias("versions")
    )
    return latest_versions.select(
        *reversed(ITEM_KEY), *latest_versions.columns[len(ITEM_KEY) :]
    )


def get_provider_codes(
    tables: Tables, families: Sequence[Family] = FAMILIES
) -> DataFrame:
    """Return ``(family, interface_id, provider_id, code_id, code, internal_code, versions)`` for current codes."""
    versions = read_code_versions(tables, families, [PROVIDER_FLAG]).drop("flag")
    provider_versions = versions.withColumnRenamed("item_id", "provider_id")
    version_count = count("*").alias("versions")
    if len(families) > 1:
        return get_latest_per_key(
            provider_versions, MAPPING_KEY, "code_id", version_count
        )
    # Spark drops constants from join keys but not grouping keys, so grouping by family would shuffle the codes twice.
    latest_versions = get_latest_per_key(
        provider_versions.drop("family"),
        ["provider_id", "interface_id"],
        "code_id",
        version_count,
    )
    return latest_versions.withColumn("family", lit(families[0].name))

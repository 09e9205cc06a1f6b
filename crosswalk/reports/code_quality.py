"""Data quality reports for current codes and the NPIs they are copied from."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    levenshtein,
    lit,
    max_by,
    min_by,
    overlay,
    reverse,
    rtrim,
    struct,
    substring,
    translate,
    when,
)

from crosswalk.families import FAMILIES, INTERFACE_KEY, PROVIDER_FLAG, Family
from crosswalk.functions.logic import as_flag, is_not_true, first_match
from crosswalk.functions.npi import (
    NPI_LENGTH,
    has_npi_length,
    has_valid_check_digit,
    is_placeholder,
    is_well_formed,
)
from crosswalk.functions.text import fold, is_one_of, text_equals
from crosswalk.operators.joins import join_skewed, flag_matches
from crosswalk.operators.mutations import union_all
from crosswalk.records.codes import (
    read_code_rows,
    read_code_versions,
    get_latest_versions,
    get_provider_codes,
)
from crosswalk.records.interfaces import is_on_interfaces, get_live_interfaces
from crosswalk.settings import DEFAULTS, Settings
from crosswalk.sources.tables import Tables, open_tables

# Whitespace often pasted in with a code: space, tab, carriage return, line feed and no-break space.
WHITESPACE_CHARS = " \t\r\n\N{NO-BREAK SPACE}"

# A value found on at least 1 in N of a family's provider rows is too frequent to identify one person.
PLACEHOLDER_FREQUENCY_DIVISOR = 1_000


def npi_quality(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate each provider's NPI and, for well-formed non-placeholder NPIs, count the providers sharing it."""
    providers_df = (
        open_tables(spark, source)
        .read("providers")
        .select("provider_id", "npi", rtrim("npi").alias("bare"))
    )
    trimmed_npi = col("bare")
    rejection_reason = first_match(
        {
            "missing": is_not_true(trimmed_npi != ""),
            "bad_length": ~has_npi_length(trimmed_npi),
            "placeholder": is_placeholder(
                trimmed_npi, settings.placeholder_npi_prefixes
            ),
            "not_digits": ~is_well_formed(trimmed_npi),
        }
    )
    plausible_df = providers_df.filter(rejection_reason.isNull())
    duplicate_npis_df = plausible_df.groupBy("bare").count().filter(col("count") > 1)
    checked_df = join_skewed(plausible_df, duplicate_npis_df, ["bare"], "left").select(
        "provider_id",
        "npi",
        when(has_valid_check_digit(trimmed_npi), "valid")
        .otherwise("bad_check_digit")
        .alias("verdict"),
        coalesce("count", lit(1)).alias("holders"),
    )
    rejected_df = providers_df.filter(rejection_reason.isNotNull()).select(
        "provider_id", "npi", rejection_reason.alias("verdict")
    )
    return union_all([checked_df, rejected_df])


def _is_adjacent_transposition(code: Column, npi: Column) -> Column:
    """Return whether the code equals the NPI with two adjacent characters transposed."""
    transpositions = (
        overlay(npi, reverse(substring(npi, pos, 2)), pos)
        for pos in range(1, NPI_LENGTH)
    )
    return reduce(or_, (code == transposed for transposed in transpositions))


def wrong_code_causes(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each mismatch between a current provider code and the provider's NPI, across all interfaces."""
    tables = open_tables(spark, source)
    code, npi = col("code_key"), col("npi_key")
    providers_df = tables.read("providers").select(
        "provider_id", "npi", fold("npi").alias("npi_key")
    )
    providers_df = providers_df.filter(has_npi_length(npi))
    mismatched_df = (
        get_provider_codes(tables)
        .join(providers_df, "provider_id")
        .withColumn("code_key", fold("code"))
        .filter(is_not_true(code == npi))
    )
    known_npis_df = providers_df.filter(
        ~is_placeholder(npi, settings.placeholder_npi_prefixes)
    ).select(npi.alias("code_key"))
    causes = {
        "empty": is_not_true(code != ""),
        "white_space": translate(code, WHITESPACE_CHARS, "")
        == translate(npi, WHITESPACE_CHARS, ""),
        "swapped": _is_adjacent_transposition(code, npi),
        "typo": levenshtein(code, npi, 1) == 1,
        "other_provider": col("is_an_npi"),
    }
    return flag_matches(mismatched_df, known_npis_df, ["code_key"], "is_an_npi").select(
        "family",
        "code_id",
        "interface_id",
        "provider_id",
        "code",
        "npi",
        first_match(causes, "other").alias("cause"),
    )


def shared_code_collisions(spark: SparkSession, source: str) -> DataFrame:
    """Find codes shared by multiple providers, or by multiple facilities, on the same interface."""
    codes_df = get_latest_versions(
        read_code_versions(open_tables(spark, source)).drop("internal_code")
    )
    return (
        codes_df.withColumn("code_key", fold("code"))
        .filter(col("code_key") != "")
        .groupBy(*INTERFACE_KEY, "flag", "code_key")
        .agg(
            count("*").alias("item_count"),
            F.min("item_id").alias("lowest_item_id"),
            max_by("item_id", "code_id").alias("newest_item_id"),
        )
        .filter(col("item_count") > 1)
    )


def provider_code_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find providers with conflicting codes across live interfaces, along with each one's most common code."""
    tables = open_tables(spark, source)
    code_counts_df = (
        get_provider_codes(tables)
        .filter(is_on_interfaces(get_live_interfaces(tables)) & (rtrim("code") != ""))
        .groupBy("provider_id", fold("code").alias("code_key"))
        .agg(count("*").alias("votes"))
    )
    conflicts_df = (
        code_counts_df.groupBy("provider_id")
        .agg(
            F.sum("votes").alias("mappings"),
            count("*").alias("distinct_codes"),
            min_by("code_key", struct(-col("votes"), "code_key")).alias(
                "majority_code"
            ),
            F.max("votes").alias("majority_count"),
        )
        .filter(col("distinct_codes") > 1)
    )
    is_npi = as_flag(text_equals("majority_code", "npi")).alias("majority_is_npi")
    return conflicts_df.join(tables.read("providers"), "provider_id").select(
        *conflicts_df.columns, is_npi
    )


def frequent_code_values(spark: SparkSession, source: str) -> DataFrame:
    """Return exact counts of placeholder values: those on at least 0.1% of a family's provider code rows.

    Nearly every code is unique, so grouping by code would shuffle the whole table. Instead, a fixed-size
    frequent-items sketch yields a small candidate set with no false negatives, and only those are counted.
    """
    tables = open_tables(spark, source)
    return union_all(_find_frequent_values(tables, family) for family in FAMILIES)


def _find_frequent_values(tables: Tables, family: Family) -> DataFrame:
    codes_df = (
        read_code_rows(tables, [family])
        .filter(is_one_of("flag", PROVIDER_FLAG))
        .select("family", fold("code").alias("code_key"))
        .filter(col("code_key") != "")
    )
    # The sketch holds at most 1 / support values, which bounds the broadcast size.
    sketch_df = codes_df.freqItems(
        ["code_key"], support=0.5 / PLACEHOLDER_FREQUENCY_DIVISOR
    )
    candidates_df = sketch_df.select(explode("code_key_freqItems").alias("code_key"))
    return (
        codes_df.join(broadcast(candidates_df), "code_key", "left_semi")
        .groupBy("family", "code_key")
        .agg(count("*").alias("occurrences"))
        .withColumn("total_rows", codes_df.agg(count("*")).scalar())
        .filter(col("occurrences") * PLACEHOLDER_FREQUENCY_DIVISOR >= col("total_rows"))
    )

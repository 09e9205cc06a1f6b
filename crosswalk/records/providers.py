"""Providers and their eligibility rules for automatic code configuration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from crosswalk.functions.logic import is_not_true, first_match
from crosswalk.functions.npi import has_npi_length
from crosswalk.functions.text import has_prefix
from crosswalk.settings import Settings
from crosswalk.sources.tables import Tables

ACTIVE_STATUS = 0
PROVIDER_USER_TYPE = 1
NO_FACILITY = 0


def read_accounts(tables: Tables) -> DataFrame:
    """Read user accounts, renaming ``user_id`` to the ``provider_id`` join key."""
    return tables.read("users").withColumnRenamed("user_id", "provider_id")


def has_home_facility() -> Column:
    """Return whether a provider has a home facility assigned. Does not check that the facility exists."""
    return col("facility_id") != NO_FACILITY


def _is_active_account(settings: Settings) -> Column:
    return (
        (col("status") == ACTIVE_STATUS)
        & (col("user_type") == PROVIDER_USER_TYPE)
        & (col("deleted") == 0)
        & ~has_prefix("last_name", settings.retired_prefix)
    )


def _get_excluded_group_members(tables: Tables, settings: Settings) -> DataFrame:
    return (
        tables.read("group_members")
        .filter(col("group_id").isin(list(settings.excluded_group_ids)))
        .select(col("user_id").alias("provider_id"))
        .distinct()
    )


def get_eligible_providers(tables: Tables, settings: Settings) -> DataFrame:
    """Providers with an active account, a home, an NPI of the right length and no excluded group."""
    return (
        tables.read("providers")
        .filter(has_home_facility() & has_npi_length("npi"))
        .join(read_accounts(tables).filter(_is_active_account(settings)), "provider_id")
        .join(_get_excluded_group_members(tables, settings), "provider_id", "left_anti")
        .select(
            "provider_id",
            "facility_id",
            "last_name",
            "first_name",
            "npi",
            "hl7_id",
            "specialty",
        )
    )


def screen_providers(tables: Tables, settings: Settings) -> DataFrame:
    """Return all providers with ``ruled_out`` set to the first failed eligibility rule, or null if eligible."""
    accounts_df = read_accounts(tables).select(
        "provider_id", is_not_true(_is_active_account(settings)).alias("inactive")
    )
    excluded_df = _get_excluded_group_members(tables, settings).withColumn(
        "excluded", lit(True)
    )
    exclusion_rules = {
        "no_account": col("inactive").isNull(),
        "inactive_account": col("inactive"),
        "no_home": is_not_true(has_home_facility()),
        "bad_npi": is_not_true(has_npi_length("npi")),
        "excluded_group": col("excluded"),
    }
    return (
        tables.read("providers")
        .join(accounts_df, "provider_id", "left")
        .join(excluded_df, "provider_id", "left")
        .withColumn("ruled_out", first_match(exclusion_rules))
        .drop("inactive", "excluded")
    )

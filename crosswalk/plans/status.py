"""Diagnostic views of each planning input, showing why a provider is or is not planned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, collect_list

from crosswalk.families import LAB, PM, Family
from crosswalk.functions.logic import as_flag
from crosswalk.functions.text import blank_to_null
from crosswalk.plans.scope import Scope
from crosswalk.records.appointments import summarize_window_activity
from crosswalk.records.codes import read_code_versions, get_latest_versions
from crosswalk.records.facilities import (
    get_active_offices,
    get_lab_links,
    get_pm_setups,
)
from crosswalk.records.interfaces import get_live_interfaces, cross_join_interfaces
from crosswalk.records.providers import get_eligible_providers
from crosswalk.settings import DEFAULTS, Settings
from crosswalk.sources.tables import Tables, open_tables


def eligible_providers(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the active providers whose codes may be configured automatically, with their names."""
    return get_eligible_providers(open_tables(spark, source), settings)


def active_facilities(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the active offices. Only these can bring a provider into scope."""
    return get_active_offices(open_tables(spark, source), settings)


def current_codes(spark: SparkSession, source: str) -> DataFrame:
    """Return the current code and version count for each provider and facility on each interface."""
    return get_latest_versions(read_code_versions(open_tables(spark, source)))


def encounter_activity(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the appointment count and first appointment date per provider and facility in the planning window."""
    return summarize_window_activity(
        open_tables(spark, source).read("encounters"), settings
    ).drop("last_appt")


def pm_facility_status(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each active office is configured correctly on each live PM interface that has a code for it."""
    tables = open_tables(spark, source)
    return get_pm_setups(tables, settings, get_live_interfaces(tables, [PM])).select(
        "interface_id",
        "facility_id",
        "name",
        "facility_code",
        blank_to_null("hl7_id").alias("hl7_id"),
        blank_to_null("code").alias("external_code"),
        "code_id",
        "is_ready",
    )


def lab_facility_status(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each active office is linked to each live Lab interface."""
    tables = open_tables(spark, source)
    lab_interfaces = get_live_interfaces(tables, [LAB])
    labs_by_facility = (
        get_lab_links(tables, lab_interfaces)
        .groupBy("facility_id")
        .agg(collect_list("interface_id").alias("labs"))
    )
    offices = get_active_offices(tables, settings).join(
        labs_by_facility, "facility_id", "left"
    )
    return cross_join_interfaces(offices, lab_interfaces).select(
        "interface_id",
        "facility_id",
        "name",
        "facility_code",
        blank_to_null("hl7_id").alias("hl7_id"),
        as_flag(array_contains("labs", col("interface_id"))).alias("is_ready"),
    )


def pm_provider_status(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each eligible provider has a code on each live PM interface, and whether it is correct."""
    status = _get_provider_status(open_tables(spark, source), settings, PM)
    return status.withColumn("code", blank_to_null("code")).withColumnRenamed(
        "code", "external_code"
    )


def lab_provider_status(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each eligible provider has a code on each live Lab interface, and whether it is correct."""
    return _get_provider_status(open_tables(spark, source), settings, LAB).drop(
        "internal_code"
    )


def _get_provider_status(
    tables: Tables, settings: Settings, family: Family
) -> DataFrame:
    scope = Scope.live(tables, settings, [family])
    return scope.with_code_status(
        cross_join_interfaces(
            get_eligible_providers(tables, settings), scope.interfaces
        )
    ).select(
        "interface_id",
        "provider_id",
        "facility_id",
        "npi",
        "specialty",
        blank_to_null("hl7_id").alias("hl7_id"),
        "code_id",
        "internal_code",
        "code",
        "has_existing",
        "is_correct",
    )

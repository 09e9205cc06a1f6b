"""Facilities and their readiness for each interface."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from crosswalk.families import FACILITY_FLAG, INTERFACE_KEY, LAB, PM
from crosswalk.functions.logic import as_flag
from crosswalk.functions.text import has_prefix, text_equals
from crosswalk.operators.mutations import union_all
from crosswalk.records.codes import read_code_versions, get_latest_versions
from crosswalk.records.interfaces import (
    Interfaces,
    get_interface_families,
    is_on_interfaces,
)
from crosswalk.settings import Settings
from crosswalk.sources.tables import Tables


def get_active_offices(tables: Tables, settings: Settings) -> DataFrame:
    """Return ``(facility_id, name, facility_code, hl7_id)`` for offices that are neither deleted nor retired."""
    return (
        tables.read("facilities")
        .filter(
            (col("pos") == settings.office_pos)
            & (col("deleted") == 0)
            & ~has_prefix("code", settings.retired_prefix)
        )
        .select("facility_id", "name", col("code").alias("facility_code"), "hl7_id")
    )


def get_lab_links(tables: Tables, interfaces: Interfaces) -> DataFrame:
    """Return the distinct ``(family, interface_id, facility_id)`` links for the given Lab interfaces."""
    return (
        tables.read("lab_facility_links")
        .select(lit(LAB.name).alias("family"), "interface_id", "facility_id")
        .filter(is_on_interfaces(interfaces))
        .distinct()
    )


def get_pm_setups(
    tables: Tables, settings: Settings, interfaces: Interfaces
) -> DataFrame:
    """Join each active office to its current code on each of the given PM interfaces that has one.

    ``is_ready`` is 1 if the office's own code, its HL7 id and the interface's code all match.
    """
    versions = read_code_versions(tables, [PM], [FACILITY_FLAG]).filter(
        is_on_interfaces(interfaces)
    )
    codes = get_latest_versions(versions.drop("internal_code")).withColumnRenamed(
        "item_id", "facility_id"
    )
    codes_match = text_equals("facility_code", "code") & text_equals(
        "facility_code", "hl7_id"
    )
    return codes.join(get_active_offices(tables, settings), "facility_id").withColumn(
        "is_ready", as_flag(codes_match)
    )


def get_ready_facilities(
    tables: Tables, settings: Settings, interfaces: Interfaces
) -> DataFrame:
    """Return ``(family, interface_id, facility_id, facility_code)`` for offices that are ready to use an interface."""
    ready_dfs = (
        (
            get_pm_setups(tables, settings, interfaces).filter(col("is_ready") == 1)
            if family is PM
            else get_lab_links(tables, interfaces).join(
                get_active_offices(tables, settings), "facility_id"
            )
        )
        for family in get_interface_families(interfaces)
    )
    return union_all(
        df.select(*INTERFACE_KEY, "facility_id", "facility_code") for df in ready_dfs
    )

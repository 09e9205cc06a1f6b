"""The audit log: one entry per automated or manual code change, timestamped in local time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from crosswalk.families import FAMILIES, MAPPING_COLUMNS, MAPPING_KEY, PM, PROVIDER_FLAG
from crosswalk.functions.logic import first_match
from crosswalk.functions.text import is_one_of
from crosswalk.operators.joins import flag_matching_ids
from crosswalk.records.interfaces import is_in_family
from crosswalk.settings import Settings
from crosswalk.sources.tables import Tables

AUDIT_LOG = "audit_log"

# Maximum time difference between an applied action and its audit entry.
LOGGING_TOLERANCE = timedelta(seconds=60)


def get_entry_family() -> Column:
    """Return the family of an audit entry, or null if its interface type is unknown."""
    return first_match(
        {
            family.name: col("interface_type") == family.interface_type
            for family in FAMILIES
        }
    )


def get_provider_code_changes(audit_log: DataFrame) -> DataFrame:
    """Return ``(family, interface_id, provider_id, updated_at, value, user_id)`` for provider code changes."""
    return (
        audit_log.filter(is_one_of("flag", PROVIDER_FLAG))
        .withColumns({"family": get_entry_family(), "provider_id": col("key_field")})
        .select(*MAPPING_COLUMNS, "updated_at", "value", "user_id")
        .dropna(subset=[*MAPPING_KEY, "updated_at"])
    )


def build_audit_value() -> Column:
    """Build the audit value for a queue entry: its code for Lab, or ``code:provider_hl7_id`` for PM."""
    parts = (coalesce(name, lit("")) for name in ("code", "provider_hl7_id"))
    return when(is_in_family(PM), concat_ws(":", *parts)).otherwise(col("code"))


def get_system_accounts(tables: Tables, settings: Settings) -> DataFrame:
    """Return all accounts with the system user name, including deleted ones."""
    return tables.read("users").filter(
        is_one_of("user_name", settings.system_user_name)
    )


def get_audit_user_id(tables: Tables, settings: Settings) -> Column:
    """Return the user id for new audit entries: the lowest non-deleted system account id, or null if none exists."""
    return (
        get_system_accounts(tables, settings)
        .filter(col("deleted") == 0)
        .agg(F.min("user_id"))
        .scalar()
    )


def with_is_automatic(
    log_entries: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Add ``is_automatic``: whether the entry's user is a system account or null (e.g. after a failed lookup)."""
    flagged_entries = flag_matching_ids(
        log_entries, get_system_accounts(tables, settings), "user_id", "is_automatic"
    )
    return flagged_entries.withColumn(
        "is_automatic", col("is_automatic") | col("user_id").isNull()
    )


def filter_manual_edits(
    audit_log: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Return the timestamped entries made by staff, regardless of what was changed."""
    timestamped_entries = audit_log.filter(col("updated_at").isNotNull())
    return (
        with_is_automatic(timestamped_entries, tables, settings)
        .filter(~col("is_automatic"))
        .drop("is_automatic")
    )

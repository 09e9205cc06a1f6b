"""Referential integrity reports. The records system does not enforce foreign keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    inline,
    lit,
    stack,
    struct,
    when,
)

from crosswalk.families import FACILITY_FLAG, PROVIDER_FLAG
from crosswalk.functions.clock import truncate_to_day
from crosswalk.functions.logic import first_match
from crosswalk.functions.text import has_prefix, is_one_of
from crosswalk.operators.literals import create_parameter_table
from crosswalk.operators.mutations import union_all
from crosswalk.records.appointments import is_appointment
from crosswalk.records.codes import ITEM_KEY, read_code_versions
from crosswalk.records.interfaces import is_on_interfaces, get_live_interfaces
from crosswalk.records.providers import ACTIVE_STATUS, read_accounts
from crosswalk.settings import DEFAULTS, Settings
from crosswalk.sources.schemas import INT, SCHEMAS, TEXT, make_schema
from crosswalk.sources.tables import Tables, open_tables

ITEM_TABLES = {PROVIDER_FLAG: "providers", FACILITY_FLAG: "facilities"}

# Maps each foreign key to the table whose first column it references. For items, the row's flag selects the table.
FOREIGN_KEYS: Mapping[str, str | Mapping[str, str]] = {
    "providers.provider_id": "users",
    "providers.facility_id": "facilities",
    "group_members.user_id": "users",
    "encounters.provider_id": "providers",
    "encounters.facility_id": "facilities",
    "lab_facility_links.interface_id": "lab_interfaces",
    "lab_facility_links.facility_id": "facilities",
    "pm_codes.interface_id": "pm_interfaces",
    "pm_codes.item_id": ITEM_TABLES,
    "lab_codes.interface_id": "lab_interfaces",
    "lab_codes.item_id": ITEM_TABLES,
    "mapping_queue.provider_id": "providers",
    "mapping_queue.facility_id": "facilities",
    "mapping_queue.pm_interface_id": "pm_interfaces",
    "mapping_queue.pm_code_id": "pm_codes",
    "mapping_queue.lab_interface_id": "lab_interfaces",
    "mapping_queue.lab_code_id": "lab_codes",
    "audit_log.user_id": "users",
    "audit_log.key_field": ITEM_TABLES,
}

# These table names are encoded as their list index to reduce shuffle size.
TARGET_TABLES = [
    "users",
    "providers",
    "facilities",
    "pm_interfaces",
    "lab_interfaces",
    "pm_codes",
    "lab_codes",
]


def orphan_references(spark: SparkSession, source: str) -> DataFrame:
    """Count the checked, null and orphaned rows for each foreign key.

    Each table is scanned once for all its foreign keys and pre-aggregated by id before a single lookup join.
    """
    tables = open_tables(spark, source)
    primary_keys_df = union_all(
        tables.read(table).select(
            lit(index).alias("target"), col(SCHEMAS[table].names[0]).alias("id")
        )
        for index, table in enumerate(TARGET_TABLES)
    )
    is_orphan = col("id").isNotNull() & col("exists").isNull()
    counts_df = (
        _count_foreign_key_values(tables)
        .join(primary_keys_df.withColumn("exists", lit(True)), ["id", "target"], "left")
        .groupBy("foreign_key")
        .agg(
            F.sum("count").alias("checked_rows"),
            F.sum(when(col("id").isNull(), col("count"))).alias("null_rows"),
            F.sum(when(is_orphan, col("count"))).alias("orphan_rows"),
            count_distinct(when(is_orphan, col("id"))).alias("orphan_ids"),
        )
    )
    key_names_df = create_parameter_table(
        spark, enumerate(FOREIGN_KEYS), make_schema(foreign_key=INT, source_column=TEXT)
    )
    return (
        key_names_df.join(counts_df, "foreign_key", "left")
        .drop("foreign_key")
        .fillna(0)
    )


def _count_foreign_key_values(tables: Tables) -> DataFrame:
    """Return ``(foreign_key, target, id, count)`` for each distinct value of each foreign key."""

    def get_target_index(target: str | Mapping[str, str]) -> Column:
        if isinstance(target, str):
            return lit(TARGET_TABLES.index(target))
        return coalesce(
            *(
                when(is_one_of("flag", flag), get_target_index(table))
                for flag, table in target.items()
            )
        )

    references_by_table: dict[str, list[Column]] = {}
    for index, (name, target) in enumerate(FOREIGN_KEYS.items()):
        table, column = name.split(".")
        reference = struct(
            lit(index).alias("foreign_key"),
            get_target_index(target).alias("target"),
            col(column).alias("id"),
        )
        references_by_table.setdefault(table, []).append(reference)
    references_df = union_all(
        tables.read(table).select(inline(array(*columns)))
        for table, columns in references_by_table.items()
    )
    return (
        references_df.filter(col("target").isNotNull())
        .groupBy("foreign_key", "target", "id")
        .count()
    )


def retired_item_codes(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find codes on live interfaces for retired or unknown items, with each item's last appointment date."""
    tables = open_tables(spark, source)
    join_keys = ["item_id", "flag"]
    codes_df = (
        read_code_versions(tables)
        .filter(is_on_interfaces(get_live_interfaces(tables)))
        .groupBy(*ITEM_KEY)
        .agg(F.max("code_id").alias("code_id"))
    )
    unpivoted_items = stack(
        lit(2), "provider_id", lit(PROVIDER_FLAG), "facility_id", lit(FACILITY_FLAG)
    )
    last_appointments_df = (
        tables.read("encounters")
        .filter(is_appointment(settings))
        .select(
            unpivoted_items.alias(*join_keys), truncate_to_day("enc_ts").alias("day")
        )
        .groupBy(*join_keys)
        .agg(F.max("day").alias("last_appt"))
    )
    return (
        codes_df.join(_get_item_states(tables, settings), join_keys, "left")
        .withColumn("reason", coalesce("state", lit("unknown")))
        .filter(col("reason") != "in_use")
        .join(last_appointments_df, join_keys, "left")
        .select(
            "family",
            "code_id",
            "interface_id",
            "flag",
            "item_id",
            "reason",
            "last_appt",
        )
    )


def _get_item_states(tables: Tables, settings: Settings) -> DataFrame:
    """Return ``(flag, item_id, state)`` for every provider with an account and every facility."""

    def classify_items(
        items_df: DataFrame, flag: str, id_column: str, **reasons: Column
    ) -> DataFrame:
        state = first_match({"deleted": col("deleted") != 0, **reasons}, "in_use")
        return items_df.select(
            lit(flag).alias("flag"),
            col(id_column).alias("item_id"),
            state.alias("state"),
        )

    provider_states_df = classify_items(
        read_accounts(tables).join(
            tables.read("providers"), "provider_id", "left_semi"
        ),
        PROVIDER_FLAG,
        "provider_id",
        inactive=col("status") != ACTIVE_STATUS,
        renamed=has_prefix("last_name", settings.retired_prefix),
    )
    has_retired_prefix = has_prefix("code", settings.retired_prefix)
    return provider_states_df.unionByName(
        classify_items(
            tables.read("facilities"),
            FACILITY_FLAG,
            "facility_id",
            renamed=has_retired_prefix,
        )
    )

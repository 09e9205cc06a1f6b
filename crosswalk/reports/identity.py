"""Entity resolution: find provider records that are duplicates or that interfaces would treat as one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lower, trim

from crosswalk.functions.logic import as_flag
from crosswalk.functions.npi import is_placeholder, is_well_formed
from crosswalk.operators.components import group_by_shared_values
from crosswalk.operators.near_matches import find_pairs_within_one_edit
from crosswalk.records.providers import read_accounts, has_home_facility
from crosswalk.settings import DEFAULTS, Settings
from crosswalk.sources.scratch import stage
from crosswalk.sources.tables import open_tables


def likely_duplicate_providers(spark: SparkSession, source: str) -> DataFrame:
    """Find provider pairs with the same home facility and first name, and last names within edit distance 1."""
    tables = open_tables(spark, source)
    normalized_columns = (
        lower(trim(name)).alias(name) for name in ("first_name", "last_name", "npi")
    )
    providers_df = stage(
        tables.read("providers")
        .filter(has_home_facility())
        .join(read_accounts(tables), "provider_id")
        .select("provider_id", "facility_id", *normalized_columns)
        .filter((col("first_name") != "") & (col("last_name") != ""))
    )
    has_same_npi = (col("low.npi") == col("high.npi")) & (col("low.npi") != "")
    return find_pairs_within_one_edit(
        providers_df, ["facility_id", "first_name"], "last_name", "provider_id"
    ).select(
        "low.provider_id",
        col("high.provider_id").alias("other_provider_id"),
        "low.facility_id",
        col("distance").alias("name_distance"),
        as_flag(has_same_npi).alias("same_npi"),
    )


def provider_identity_clusters(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster providers into connected components linked by well-formed, non-placeholder NPIs or HL7 ids."""
    providers_df = open_tables(spark, source).read("providers")
    identifier = col("identifier")
    identifiers_df = (
        providers_df.select(
            "provider_id",
            explode(array(trim("npi"), trim("hl7_id"))).alias("identifier"),
        )
        .filter(
            is_well_formed(identifier)
            & ~is_placeholder(identifier, settings.placeholder_npi_prefixes)
        )
        .withColumn("identifier", identifier.try_cast("long"))
    )
    clusters_df = group_by_shared_values(
        providers_df, identifiers_df, "provider_id", "identifier"
    )
    return clusters_df.withColumnsRenamed(
        {
            "group_id": "cluster_id",
            "item_count": "cluster_size",
            "value_count": "identifier_count",
        }
    )

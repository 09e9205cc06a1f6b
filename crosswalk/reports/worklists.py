"""Staff worklists: at-risk appointments and mapping gaps that the loaders cannot or do not fix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from crosswalk.families import (
    FAMILIES,
    INTERFACE_KEY,
    LAB,
    MAPPING_COLUMNS,
    MAPPING_KEY,
    PM,
)
from crosswalk.functions.clock import time_literal
from crosswalk.functions.logic import as_flag, first_match
from crosswalk.functions.text import text_equals
from crosswalk.operators.joins import join_skewed, flag_matches
from crosswalk.operators.literals import cross_join_parameters
from crosswalk.operators.mutations import union_all
from crosswalk.operators.ordered import OrderedGroups, sample_split_points, row_number
from crosswalk.plans.scope import Scope
from crosswalk.records.appointments import (
    WORKPLACE_KEY,
    summarize_window_activity,
    filter_appointments,
)
from crosswalk.records.facilities import (
    get_active_offices,
    get_lab_links,
    get_pm_setups,
)
from crosswalk.records.interfaces import is_in_family
from crosswalk.records.providers import get_eligible_providers
from crosswalk.settings import DEFAULTS, Settings
from crosswalk.sources.schemas import TEXT, make_schema
from crosswalk.sources.scratch import stage
from crosswalk.sources.tables import open_tables


def appointments_at_risk(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return upcoming appointments whose provider has a gap at that facility, ranked by time within each facility."""
    scope = Scope.live(open_tables(spark, source), settings)
    upcoming = filter_appointments(
        scope.tables.read("encounters"), settings, settings.window
    ).filter(col("enc_ts") >= time_literal(settings.local_run_at))
    # An upcoming appointment at the home facility already implies a working provider, so no activity check is needed.
    gap_counts = (
        scope.gaps(get_eligible_providers(scope.tables, settings))
        .groupBy(*WORKPLACE_KEY)
        .agg(
            count_if(is_in_family(PM)).alias("pm_gaps"),
            count_if(is_in_family(LAB)).alias("lab_gaps"),
        )
    )
    worklists = OrderedGroups(
        sample_split_points(upcoming), ["facility_id"], ["enc_ts", "encounter_id"]
    )
    ranked = worklists.scan(
        join_skewed(upcoming.distinct(), gap_counts, WORKPLACE_KEY),
        worklist_rank=row_number(),
    )
    return ranked.select(*upcoming.columns, "pm_gaps", "lab_gaps", "worklist_rank")


def visiting_provider_gaps(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find incorrect provider codes at ready facilities other than the home facility, which no loader checks.

    ``also_home_gap`` is 1 if the loaders already detect the same gap through the provider's home facility.
    """
    scope = Scope.live(open_tables(spark, source), settings)
    providers = get_eligible_providers(scope.tables, settings).withColumnRenamed(
        "facility_id", "home_facility_id"
    )
    activity = join_skewed(
        summarize_window_activity(scope.tables.read("encounters"), settings),
        providers,
        ["provider_id"],
    )
    columns = [
        *MAPPING_COLUMNS,
        "facility_id",
        "home_facility_id",
        "first_appt",
        "appointments",
    ]
    gaps = stage(scope.gaps(activity).select(*columns))
    is_home = col("facility_id") == col("home_facility_id")
    visiting_gaps = flag_matches(
        gaps.filter(~is_home), gaps.filter(is_home), MAPPING_KEY, "also_home_gap"
    )
    return visiting_gaps.select(
        *columns, as_flag(col("also_home_gap")).alias("also_home_gap")
    )


def unready_facility_impact(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank misconfigured facilities per PM interface by the number of appointments whose code fixes they block."""
    scope = Scope.live(open_tables(spark, source), settings, [PM])
    setup_key = [*INTERFACE_KEY, "facility_id"]
    causes = {
        "hl7_id": text_equals("facility_code", "code"),
        "external_code": text_equals("facility_code", "hl7_id"),
    }
    unready_setups = (
        get_pm_setups(scope.tables, settings, scope.interfaces)
        .filter(col("is_ready") == 0)
        .select(*setup_key, first_match(causes, "both").alias("cause"))
    )
    working_providers = get_eligible_providers(scope.tables, settings).join(
        summarize_window_activity(scope.tables.read("encounters"), settings),
        WORKPLACE_KEY,
    )
    blocked_counts = (
        scope.with_code_status(
            join_skewed(working_providers, unready_setups, ["facility_id"])
        )
        .filter(col("is_correct") == 0)
        .groupBy(*setup_key)
        .agg(
            count("*").alias("blocked_providers"),
            F.sum("appointments").alias("blocked_appointments"),
        )
    )
    impact = stage(
        unready_setups.join(blocked_counts, setup_key, "left").fillna(0).drop("family")
    )
    impact = impact.withColumn("urgency", -col("blocked_appointments"))
    ranking = OrderedGroups(
        sample_split_points(impact), ["interface_id"], ["urgency", "facility_id"]
    )
    return ranking.scan(impact, cheap_to_reread=True, fix_rank=row_number()).drop(
        "urgency"
    )


def unconnected_facilities(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find active offices that have working providers but are not connected to any interface in a family.

    An office with no code on any live PM interface, or no link to any live lab, is missing from both the gap and
    unready facility reports, so its providers silently remain unmapped.
    """
    scope = Scope.live(open_tables(spark, source), settings)
    provider_counts = (
        scope.working_providers()
        .groupBy("facility_id")
        .agg(count("*").alias("working_providers"))
    )
    offices = get_active_offices(scope.tables, settings).join(
        provider_counts, "facility_id"
    )
    connections = union_all(
        [
            get_pm_setups(scope.tables, settings, scope.interfaces),
            get_lab_links(scope.tables, scope.interfaces),
        ]
    )
    return (
        cross_join_parameters(
            offices, ([family.name] for family in FAMILIES), make_schema(family=TEXT)
        )
        .join(connections, ["facility_id", "family"], "left_anti")
        .select("family", "facility_id", "name", "facility_code", "working_providers")
    )

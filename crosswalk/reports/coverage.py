"""Reports on mapping coverage and the planned outcome for each provider."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    grouping,
    lag,
    lit,
    lower,
    struct,
    try_divide,
    when,
)

from crosswalk.families import INTERFACE_KEY, MAPPING_COLUMNS
from crosswalk.functions.logic import is_not_true, first_match
from crosswalk.operators.joins import join_skewed
from crosswalk.operators.literals import create_parameter_table
from crosswalk.operators.mutations import union_all
from crosswalk.operators.range_sets import RangeSets
from crosswalk.plans.actions import action_type, get_skip_reason
from crosswalk.plans.scope import Scope, new_code
from crosswalk.records.appointments import WORKPLACE_KEY, filter_appointments
from crosswalk.records.facilities import get_ready_facilities
from crosswalk.records.interfaces import cross_join_interfaces
from crosswalk.records.providers import get_eligible_providers, screen_providers
from crosswalk.settings import DEFAULTS, DateRange, Settings, month_end, shift_months
from crosswalk.sources.schemas import DATE, ID, INT, make_schema
from crosswalk.sources.tables import open_tables

# What-if trials for gap_counts_by_run_date: the number of month-end run dates, and the window sizes in months.
TRIAL_RUN_DATES = 12
TRIAL_WINDOW_MONTHS = (1, 3)


def interface_coverage(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count correct, missing and wrong in-scope mappings by facility, interface and family, with a grand total."""
    scope = Scope.live(open_tables(spark, source), settings)
    # Flagging each provider's first row, overall and per family, turns the distinct counts into plain sums.
    # A provider has at most one row per interface, so the window partitions are small.
    previous_family = lag("family").over(
        Window.partitionBy("provider_id").orderBy("family")
    )
    mappings_df = scope.mappings(scope.working_providers()).select(
        *MAPPING_COLUMNS,
        "facility_id",
        "is_correct",
        "code_id",
        previous_family.alias("earlier_family"),
    )
    mappings_df = mappings_df.withColumn(
        "opens_family", is_not_true(col("earlier_family") == col("family"))
    )
    # A rollup of empty input has no grand total, so add a dummy row that does not affect the reported counts.
    dummy_df = create_parameter_table(spark, [(None,)], make_schema(provider_id=ID))
    grains = {"all": "family", "family": "interface_id", "interface": "facility_id"}
    has_provider = col("provider_id").isNotNull()
    totals_df = (
        union_all([mappings_df, dummy_df])
        .rollup(*INTERFACE_KEY, "facility_id")
        .agg(
            first_match(
                {grain: grouping(column) == 1 for grain, column in grains.items()},
                "facility",
            ).alias("grain"),
            count("provider_id").alias("in_scope"),
            count_if(col("is_correct") == 1).alias("correct"),
            count_if(has_provider & col("code_id").isNull()).alias("missing"),
            count_if("opens_family").alias("family_providers"),
            count_if(has_provider & col("earlier_family").isNull()).alias(
                "all_providers"
            ),
        )
    )
    grain = col("grain")
    provider_count = (
        when(grain == "all", col("all_providers"))
        .when(grain == "family", col("family_providers"))
        .otherwise(col("in_scope"))
    )
    return totals_df.filter((grain == "all") | (col("in_scope") > 0)).select(
        "grain",
        *INTERFACE_KEY,
        "facility_id",
        "in_scope",
        "correct",
        "missing",
        (col("in_scope") - col("correct") - col("missing")).alias("wrong"),
        provider_count.alias("provider_count"),
        try_divide("correct", "in_scope").alias("correct_share"),
    )


def provider_outcomes(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the planned action, or the first rule that prevents one, per provider and automated interface."""
    scope = Scope.automated(open_tables(spark, source), settings)
    interface_key = struct(*INTERFACE_KEY)
    # Join providers to their home facility before the cross join with interfaces. The collected list has at
    # most one element per interface.
    ready_facilities_df = (
        get_ready_facilities(scope.tables, settings, scope.interfaces)
        .groupBy("facility_id", "facility_code")
        .agg(collect_list(interface_key).alias("ready_on"))
    )
    workplaces_df = scope.workplaces().withColumn("works_at_home", lit(True))
    providers_df = screen_providers(scope.tables, settings).join(
        workplaces_df, WORKPLACE_KEY, "left"
    )
    pairs_df = cross_join_interfaces(
        join_skewed(providers_df, ready_facilities_df, ["facility_id"], "left"),
        scope.interfaces,
    )
    exclusion_rules = {
        "facility_not_ready": is_not_true(array_contains("ready_on", interface_key)),
        "no_appointment": col("works_at_home").isNull(),
    }
    pairs_df = pairs_df.withColumns(
        {
            "ruled_out": coalesce("ruled_out", first_match(exclusion_rules)),
            "new_code": new_code(),
        }
    )
    outcome = coalesce(
        "ruled_out",
        when(col("is_correct") == 1, "correct"),
        get_skip_reason(scope),
        lower(action_type()),
    )
    return scope.with_code_status(pairs_df).select(
        *MAPPING_COLUMNS, outcome.alias("outcome")
    )


def gap_counts_by_run_date(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the gaps each live interface would show for each recent month-end run date and window size.

    Code correctness does not depend on the window, so encounters are scanned once into a bitmask per provider
    and facility, with one bit per trial, and gaps are computed once for all trials.
    """
    scope = Scope.live(open_tables(spark, source), settings)
    run_dates = [
        month_end(shift_months(settings.run_date, -months_ago))
        for months_ago in range(TRIAL_RUN_DATES)
    ]
    trials = [
        (run_date, months) for run_date in run_dates for months in TRIAL_WINDOW_MONTHS
    ]
    windows = RangeSets([DateRange.around(*trial) for trial in trials])

    appointments_df = filter_appointments(
        scope.tables.read("encounters"), settings, windows.span
    )
    working_providers_df = get_eligible_providers(scope.tables, settings).join(
        windows.of_events(appointments_df, WORKPLACE_KEY, "enc_ts"), WORKPLACE_KEY
    )
    gap_counts_df = (
        windows.count(
            scope.gaps(working_providers_df), ["facility_id", *INTERFACE_KEY], "gaps"
        )
        .groupBy(*INTERFACE_KEY, "range_no")
        .agg(F.sum("gaps").alias("gaps"), count("*").alias("gap_facilities"))
    )
    trial_rows = [(index, *trial) for index, trial in enumerate(trials)]
    trials_df = create_parameter_table(
        spark, trial_rows, make_schema(range_no=INT, run_date=DATE, window_months=INT)
    )
    return (
        cross_join_interfaces(trials_df, scope.interfaces)
        .join(gap_counts_df, [*INTERFACE_KEY, "range_no"], "left")
        .select(*INTERFACE_KEY, "run_date", "window_months", "gaps", "gap_facilities")
        .fillna(0)
    )

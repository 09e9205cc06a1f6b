"""A materialized view of all gaps, maintained incrementally from changes to its source tables.

A provider's gaps depend on its own rows, its appointments at its home facility and the interfaces that facility is
ready for. A refresh therefore:

1. finds the rows changed since its last commit, reading only the folders written since then;
2. updates the stored workplaces for the new window and bookings (see ``workplace_view``);
3. finds the providers referenced by those rows' before or after images, those that started or stopped working at their
   home facility, and those whose home facility's readiness actually changed;
4. recomputes the gaps of these providers and diffs the result against their stored gaps;
5. subtracts the old state of each changed gap from its facility's totals and adds the new state.

The gaps, their totals, the change log (opened, closed, changed) and the checkpoint are committed together.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from crosswalk.families import (
    FACILITY_FLAG,
    FAMILIES,
    INTERFACE_KEY,
    MAPPING_KEY,
    PM,
    PROVIDER_FLAG,
)
from crosswalk.functions.logic import first_match
from crosswalk.functions.text import is_one_of
from crosswalk.operators.diffs import (
    UPDATE,
    sum_counts_by_key,
    as_inserts,
    compute_count_deltas,
    compute_row_changes,
    to_weighted_rows,
)
from crosswalk.operators.joins import join_skewed
from crosswalk.operators.literals import create_parameter_table
from crosswalk.operators.mutations import union_all
from crosswalk.plans.scope import GAP_SCHEMA, ID_COLUMNS, Scope
from crosswalk.plans.workplace_view import (
    get_dated_workplaces,
    compute_workplace_changes,
)
from crosswalk.records.appointments import WORKPLACE_KEY
from crosswalk.records.facilities import get_ready_facilities
from crosswalk.records.interfaces import read_interface_rows
from crosswalk.settings import DEFAULTS, DateRange, Settings
from crosswalk.sources import files
from crosswalk.sources.changes import Change
from crosswalk.sources.schemas import ID, KEYED_TABLES, SCHEMAS, make_schema
from crosswalk.sources.scratch import short_lived_staging, stage, stage_with_metrics
from crosswalk.sources.store import Store, open_store, pin_source
from crosswalk.sources.tables import TableFiles, Tables, load_commit

log = logging.getLogger(__name__)

GAPS = "mapping_gaps"
GAP_CHANGES = "mapping_gap_changes"
GAP_TOTALS = "mapping_gap_totals"
WORKPLACES = "mapping_gap_workplaces"

TOTALS_KEY = ["facility_id", *INTERFACE_KEY]

# The key in ``marks`` that holds the checkpoint of the last refresh.
LAST_REFRESH = "last refresh of the gaps"

INTERFACE_TABLES = [family.interface_table for family in FAMILIES]


class RefreshCheckpoint(NamedTuple):
    """The tables and window of the last refresh. ``encounters`` is None if its folders have changed since."""

    tables: Tables
    window: DateRange
    encounters: TableFiles | None


def refresh_gaps(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh the stored ``mapping_gaps`` and return the gaps that were opened, closed or changed.

    Only providers that may be affected by the store's commits, new bookings or a window shift are recomputed. A full
    refresh runs the first time, when the settings change, or when a master table's source files have changed.
    ``mapping_gap_totals`` holds the ``gaps``, ``missing`` and ``wrong`` counts per facility and interface.
    Each returned row has the ``commit`` of the refresh and the gap's current state, or its last state if it closed.
    """
    store = open_store(spark, source, output)
    refresh(store, settings)
    return store.tables.read(GAP_CHANGES).filter(col("commit") == store.tables.version)


def refresh(store: Store, settings: Settings, label: str | None = None) -> None:
    """Refresh the gaps in a single commit, with an optional label."""
    scope = Scope.live(store.tables, settings)
    fingerprint = _compute_refresh_fingerprint(store, settings)
    source_sizes = dict(
        pin for table in SCHEMAS for pin in pin_source(store.tables, table).values()
    )
    with short_lived_staging(store.spark):
        checkpoint = _load_refresh_checkpoint(store, fingerprint)
        changes = (
            _build_incremental_refresh(checkpoint, scope)
            if checkpoint
            else _build_full_refresh(scope)
        )
        window = [day.isoformat() for day in settings.window]
        metadata = {
            "basis": fingerprint,
            "sources": source_sizes,
            "window": window,
            "commit": store.tables.version + 1,
        }
        store.commit(*changes, marks={LAST_REFRESH: metadata}, label=label)


def get_changed_rows(old_tables: Tables, new_tables: Tables) -> dict[str, DataFrame]:
    """Return each table's inserted and deleted rows, plus the before and after images of its updated rows."""

    def diff_table(table: str) -> DataFrame:
        if table in KEYED_TABLES:
            return to_weighted_rows(new_tables.changes_since(old_tables, table))
        return _symmetric_difference(old_tables.read(table), new_tables.read(table))

    return {
        table: diff_table(table)
        for table in ID_COLUMNS
        if _has_table_changed(table, old_tables, new_tables)
    }


def find_affected_providers(
    changed_rows: Mapping[str, DataFrame], old_scope: Scope, new_scope: Scope
) -> DataFrame:
    """Return each ``provider_id`` whose gaps may be affected by the output of ``get_changed_rows`` for two states."""
    referenced_ids = [
        create_parameter_table(
            new_scope.tables.spark, [], make_schema(provider_id=ID, facility_id=ID)
        )
    ]
    referenced_ids = stage(
        union_all(
            [
                *referenced_ids,
                *(
                    _select_referenced_ids(table, df)
                    for table, df in changed_rows.items()
                ),
            ]
        ).distinct()
    )
    providers_df, facilities_df = (
        referenced_ids.select(column).dropna() for column in WORKPLACE_KEY
    )
    if not facilities_df.isEmpty():
        facility_scopes = (
            scope.around(facilities_df) for scope in (old_scope, new_scope)
        )
        readiness_diff_df = _symmetric_difference(
            *(
                get_ready_facilities(
                    subscope.tables, subscope.settings, subscope.interfaces
                )
                for subscope in facility_scopes
            )
        )
        providers_df = providers_df.union(
            _find_providers_by_home_facility(readiness_diff_df, new_scope.tables)
        ).distinct()
    return providers_df


def compute_gap_changes(
    gaps_df: DataFrame, workplaces_df: DataFrame, providers_df: DataFrame, scope: Scope
) -> DataFrame:
    """Recompute the given providers' gaps and diff them against the stored ones using ``compute_row_changes``."""
    provider_workplaces_df = stage(
        join_skewed(
            workplaces_df.select(WORKPLACE_KEY),
            providers_df,
            ["provider_id"],
            "left_semi",
        )
    )
    current_df = scope.gaps_at(provider_workplaces_df).select(GAP_SCHEMA.names)
    return compute_row_changes(
        gaps_df.join(providers_df, "provider_id", "left_semi").select(GAP_SCHEMA.names),
        current_df,
        MAPPING_KEY,
    )


def _select_referenced_ids(table: str, df: DataFrame) -> DataFrame:
    """Select the ``provider_id`` or ``facility_id`` that each row references. Labs do not require facility codes."""
    entity_id = col(ID_COLUMNS[table])
    if table in ("facilities", "lab_facility_links"):
        return df.select(entity_id)
    if "flag" not in df.columns:
        return df.select(entity_id.alias("provider_id"))
    is_facility = is_one_of("flag", FACILITY_FLAG) & lit(table == PM.code_table)
    return df.select(
        when(is_one_of("flag", PROVIDER_FLAG), entity_id), when(is_facility, entity_id)
    ).toDF(*WORKPLACE_KEY)


def _has_table_changed(table: str, old_tables: Tables, new_tables: Tables) -> bool:
    return old_tables.entries[table].folders() != new_tables.entries[table].folders()


def _find_providers_by_home_facility(
    facilities_df: DataFrame, tables: Tables
) -> DataFrame:
    providers_df = tables.read("providers").select(WORKPLACE_KEY)
    facility_ids_df = facilities_df.select("facility_id").distinct()
    return join_skewed(
        providers_df, facility_ids_df, ["facility_id"], "left_semi"
    ).select("provider_id")


def _find_providers_on_toggled_interfaces(
    old_tables: Tables, scope: Scope
) -> DataFrame:
    """Return the providers whose home facility is or was ready for an interface that went live or was deleted."""
    states = old_tables, scope.tables
    toggled_df = stage(
        _symmetric_difference(
            *(
                read_interface_rows(state).filter("is_live").select(INTERFACE_KEY)
                for state in states
            )
        )
    )
    return _find_providers_by_home_facility(
        union_all(
            get_ready_facilities(state, scope.settings, toggled_df) for state in states
        ),
        scope.tables,
    )


def _symmetric_difference(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    tagged_df = union_all(
        df.withColumn("side", lit(side)) for side, df in enumerate([left_df, right_df])
    )
    return (
        tagged_df.groupBy(left_df.columns)
        .agg((F.min("side") == F.max("side")).alias("alone"))
        .filter("alone")
        .drop("alone")
    )


def _build_incremental_refresh(
    checkpoint: RefreshCheckpoint, scope: Scope
) -> list[Change]:
    """Build the changes for a refresh that recomputes only the affected providers."""
    tables, changes = scope.tables, []
    affected_dfs = [
        find_affected_providers(
            get_changed_rows(checkpoint.tables, tables),
            replace(scope, tables=checkpoint.tables),
            scope,
        )
    ]
    if any(
        _has_table_changed(table, checkpoint.tables, tables)
        for table in INTERFACE_TABLES
    ):
        affected_dfs.append(
            _find_providers_on_toggled_interfaces(checkpoint.tables, scope)
        )
    workplace_changes_df = compute_workplace_changes(
        tables.read(WORKPLACES),
        checkpoint.window,
        checkpoint.encounters,
        tables,
        scope.settings,
    )
    if workplace_changes_df is not None:
        workplace_changes_df = stage(workplace_changes_df)
        inserted_or_deleted_df = to_weighted_rows(
            workplace_changes_df.filter(col("change") != UPDATE)
        )
        home_providers_df = tables.read("providers").join(
            inserted_or_deleted_df, WORKPLACE_KEY, "left_semi"
        )
        affected_dfs.append(home_providers_df.select("provider_id"))
        changes.append(
            _build_merge_change(WORKPLACES, workplace_changes_df, WORKPLACE_KEY)
        )

    providers_df, metrics = stage_with_metrics(
        union_all(affected_dfs).distinct(), providers=count("*")
    )
    log.info("%d providers are judged again", metrics["providers"])
    if not metrics["providers"]:
        return changes
    gaps_df, workplaces_df = (
        tables.read_near(table, providers_df, "provider_id")
        for table in (GAPS, WORKPLACES)
    )
    for change in changes:
        workplaces_df = change.merge(workplaces_df)
    gap_changes_df = stage(
        compute_gap_changes(gaps_df, workplaces_df, providers_df, scope)
    )
    deltas_df = _compute_total_deltas(gap_changes_df)
    totals_change = Change.rewrite(
        GAP_TOTALS,
        deltas_df,
        TOTALS_KEY,
        lambda stored_df: sum_counts_by_key(
            stored_df.unionByName(deltas_df), TOTALS_KEY
        ),
    )
    return [*changes, totals_change, *_build_gap_table_changes(gap_changes_df, tables)]


def _build_full_refresh(scope: Scope) -> list[Change]:
    """Build the changes for a refresh that recomputes every provider."""
    workplaces_df = stage(get_dated_workplaces(scope.tables, scope.settings))
    gaps_df = stage(
        scope.gaps(scope.working_providers(workplaces_df.select(WORKPLACE_KEY))).select(
            GAP_SCHEMA.names
        )
    )
    gap_changes_df = as_inserts(gaps_df)
    changes = [
        Change.overwrite(WORKPLACES, workplaces_df),
        Change.overwrite(GAP_TOTALS, _compute_total_deltas(gap_changes_df)),
    ]
    if GAPS in scope.tables.entries:
        gap_changes_df = stage(
            compute_row_changes(
                scope.tables.read(GAPS).select(GAP_SCHEMA.names), gaps_df, MAPPING_KEY
            )
        )
    return [*changes, *_build_gap_table_changes(gap_changes_df, scope.tables)]


def _compute_total_deltas(gap_changes_df: DataFrame) -> DataFrame:
    is_missing = col("code_id").isNull()
    return compute_count_deltas(
        gap_changes_df,
        TOTALS_KEY,
        gaps=lit(True),
        missing=is_missing,
        wrong=~is_missing,
    )


def _build_merge_change(
    table: str, row_changes_df: DataFrame, merge_key: Sequence[str]
) -> Change:
    keys_df = row_changes_df.select(
        *(coalesce("after", "before")[name].alias(name) for name in merge_key)
    )
    return Change.replace_keys(
        table, keys_df, row_changes_df.dropna(subset="after").select("after.*")
    )


def _build_gap_table_changes(gap_changes_df: DataFrame, tables: Tables) -> list[Change]:
    """Build the changes that merge changed gaps into the stored table and append them to the change log."""
    gap = coalesce("after", "before")
    change_type = first_match(
        {"opened": col("before").isNull(), "closed": col("after").isNull()}, "changed"
    )
    change_log_df = gap_changes_df.select(
        lit(tables.version + 1).cast(ID), change_type, gap
    ).toDF("commit", "change", "gap")
    change_log_df = change_log_df.select("commit", "change", "gap.*")
    return [
        _build_merge_change(GAPS, gap_changes_df, MAPPING_KEY),
        Change.append(GAP_CHANGES, change_log_df),
    ]


def _compute_refresh_fingerprint(store: Store, settings: Settings) -> str:
    """Hash the store location and the settings that must stay the same for an incremental refresh to be valid."""
    parts = store.location, replace(
        settings, run_at=DEFAULTS.run_at, window_months=DEFAULTS.window_months
    )
    return hashlib.sha256(repr(parts).encode()).hexdigest()


def _load_refresh_checkpoint(
    store: Store, fingerprint: str
) -> RefreshCheckpoint | None:
    """Load the checkpoint of the last refresh, or return None if an incremental refresh is not possible.

    Commits do not record new files in the source, and an operator may have deleted folders the checkpoint needs.
    """
    spark = store.spark
    metadata = store.tables.marks.get(LAST_REFRESH)
    if not metadata or metadata["basis"] != fingerprint:
        return None
    old_tables = load_commit(spark, store.location, metadata["commit"])
    tracked_tables = [*ID_COLUMNS, *INTERFACE_TABLES]
    old_folders, new_folders = (
        {f for name in tracked_tables for f in state.entries[name].folders()}
        for state in (old_tables, store.tables)
    )
    resized_folders = {
        folder
        for folder, size in metadata["sources"].items()
        if files.get_size_in_bytes(spark, [folder]) != size
    }
    if resized_folders & old_folders or not all(
        files.exists(spark, folder) for folder in old_folders - new_folders
    ):
        return None
    encounters = old_tables.entries["encounters"]
    window = DateRange(*map(date.fromisoformat, metadata["window"]))
    return RefreshCheckpoint(
        old_tables, window, None if encounters.base in resized_folders else encounters
    )

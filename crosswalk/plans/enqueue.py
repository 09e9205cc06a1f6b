"""Upsert actions into the work queue.

An action updates the pending rows for its interface and provider, or inserts one if there is none, so planning
is idempotent. A store keeps the pending rows separately and rewrites only those.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from operator import call
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from crosswalk.families import (
    FAMILIES,
    INTERFACE_KEY,
    MAPPING_COLUMNS,
    MAPPING_KEY,
    PROVIDER_FLAG,
)
from crosswalk.functions.clock import time_literal
from crosswalk.functions.logic import first_match
from crosswalk.operators.joins import flag_matches
from crosswalk.operators.literals import create_parameter_table
from crosswalk.operators.mutations import update_from
from crosswalk.operators.ordered import OrderedGroups, sample_split_points, row_number
from crosswalk.plans.actions import action_type, get_skip_reason
from crosswalk.plans.rules import get_matched_rule_ids
from crosswalk.plans.scope import GAP_CONSTRAINTS, Scope
from crosswalk.records.interfaces import (
    Interface,
    Interfaces,
    get_interface_families,
    is_in_family,
    is_on_interfaces,
)
from crosswalk.records.queue import (
    PENDING,
    QUEUE,
    build_queue_change,
    read_pending,
    to_queue_rows,
)
from crosswalk.session import map_concurrently
from crosswalk.settings import Settings
from crosswalk.sources.changes import Change
from crosswalk.sources.schemas import ID, TEXT, make_schema
from crosswalk.sources.scratch import stage, stage_with_metrics
from crosswalk.sources.tables import Tables

# An Observation cannot group, so it tests each row once per interface. Above this limit, use a separate aggregation.
MAX_OBSERVED_INTERFACES = 32

# Column name and predicate for each ``GapCounts`` field, evaluated on assessed gaps flagged with ``is_queued``.
GAP_COUNT_CONDITIONS = {
    "broken_gaps": "is_broken",
    "new_actions": "action_type IS NOT NULL AND NOT is_queued",
    "queued_actions": "action_type IS NOT NULL AND is_queued",
}


class GapCounts(NamedTuple):
    """Counts of an interface's gaps that violate a constraint, need a new queue row, or have a pending one."""

    broken: int = 0
    new: int = 0
    queued: int = 0


def assess_gaps(gaps: DataFrame, scope: Scope) -> DataFrame:
    """Derive the columns that a load needs for each gap. ``action_type`` is null if the gap is skipped.

    If the site has custom exclusion rules, the ids of the matching rules are appended as ``matched_rules``.
    """
    rule_cols = (
        []
        if scope.settings.exclusion_rules is None
        else [get_matched_rule_ids(scope).alias("matched_rules")]
    )
    return gaps.select(
        *MAPPING_COLUMNS,
        "facility_id",
        "code_id",
        "new_code",
        when(get_skip_reason(scope).isNull(), action_type()).alias("action_type"),
        GAP_CONSTRAINTS.are_broken().alias("is_broken"),
        *rule_cols,
    )


def count_per_interface(flagged_df: DataFrame) -> DataFrame:
    """Compute the ``GapCounts`` columns per interface from assessed gaps flagged with ``is_queued``."""
    count_exprs = (
        expr(f"count_if({condition}) AS {name}")
        for name, condition in GAP_COUNT_CONDITIONS.items()
    )
    return flagged_df.groupBy(*INTERFACE_KEY).agg(*count_exprs)


def _stage_with_gap_counts(
    flagged_df: DataFrame, interfaces: Interfaces
) -> tuple[DataFrame, dict[tuple[str, int], GapCounts]]:
    if (
        isinstance(interfaces, DataFrame)
        or not 0 < len(interfaces) <= MAX_OBSERVED_INTERFACES
    ):
        gaps_df = stage(flagged_df)
        return gaps_df, {
            row[:2]: GapCounts(*row[2:])
            for row in count_per_interface(gaps_df).collect()
        }

    def build_metric(family: str, interface_id: int) -> Column:
        interface_filter = f"interface_id = {interface_id} AND family = '{family}'"
        return expr(
            f"concat_ws(' ', {', '.join(f'count_if({interface_filter} AND {condition})' for condition in GAP_COUNT_CONDITIONS.values())})"
        )

    keys_by_metric = {
        f"interface_{index}": interface.key
        for index, interface in enumerate(interfaces)
    }
    gaps_df, metrics = stage_with_metrics(
        flagged_df, **{name: build_metric(*key) for name, key in keys_by_metric.items()}
    )
    return gaps_df, {
        key: GapCounts(*map(int, metrics[name].split()))
        for name, key in keys_by_metric.items()
    }


class QueueMergePlan:
    """Assessed gaps matched against the pending queue rows, materialized once and counted before any merge.

    Attributes:
        gaps: The assessed gaps, with an ``is_queued`` flag.
        tallies: The ``GapCounts`` of each interface, by interface key.
    """

    def __init__(self, assessed_df: DataFrame, scope: Scope) -> None:
        self._scope = scope
        self._families = get_interface_families(scope.interfaces)
        self._pending = read_pending(scope.tables, self._families)
        flagged_df = flag_matches(assessed_df, self._pending, MAPPING_KEY, "is_queued")
        tasks = [
            lambda: _stage_with_gap_counts(flagged_df, scope.interfaces),
            lambda: scope.tables.highest_id(QUEUE),
        ]
        (self.gaps, gap_counts), self._highest_id = map_concurrently(
            scope.tables.spark, call, tasks
        )
        self.tallies = defaultdict(GapCounts, gap_counts)

    def merge(self, interfaces: Sequence[Interface]) -> Change:
        """Build the change that upserts these interfaces' actions. New ids are assigned in the order given."""
        inserted_df = self._new_rows(interfaces)
        gap_counts = [self.tallies[interface.key] for interface in interfaces]
        highest_id = self._highest_id + sum(counts.new for counts in gap_counts)
        if not any(counts.queued for counts in gap_counts):
            return build_queue_change(inserted_df).with_highest_id(highest_id)
        updated_df = to_queue_rows(
            update_from(
                self._pending, self._actions(interfaces, is_queued=True), MAPPING_KEY
            )
        )
        return build_queue_change(
            updated_df.unionByName(inserted_df), self._families
        ).with_highest_id(highest_id)

    def _actions(self, interfaces: Sequence[Interface], is_queued: bool) -> DataFrame:
        """Return the actions with or without a pending row, depending on ``is_queued``."""
        condition = (
            is_on_interfaces(interfaces)
            & col("action_type").isNotNull()
            & (col("is_queued") == is_queued)
        )
        return to_entry_values(self.gaps.filter(condition))

    def _new_rows(self, interfaces: Sequence[Interface]) -> DataFrame:
        """Build the new queue rows, giving each interface the next block of ids in ``provider_id`` order."""
        actions_df = self._actions(interfaces, is_queued=False)
        block_sizes = [self.tallies[interface.key].new for interface in interfaces]
        id_offsets = accumulate(block_sizes, initial=self._highest_id)
        offset_rows = [
            (*interface.key, offset)
            for interface, offset in zip(interfaces, id_offsets, strict=False)
        ]
        offsets_df = create_parameter_table(
            actions_df.sparkSession,
            offset_rows,
            make_schema(family=TEXT, interface_id=ID, taken=ID),
        )
        groups = OrderedGroups(
            sample_split_points(actions_df),
            INTERFACE_KEY,
            ["provider_id"],
            largest=max(block_sizes, default=0),
        )
        numbered_df = groups.scan(actions_df, cheap_to_reread=True, number=row_number())
        values = build_new_entry_values(
            col("taken") + col("number"), self._scope.settings
        )
        return to_queue_rows(numbered_df.join(offsets_df, INTERFACE_KEY), values)


def to_entry_values(actions: DataFrame, *extra_cols: str) -> DataFrame:
    """Project actions to the queue columns that are set on both insert and update."""
    new_codes = (
        col("new_code").alias(name)
        for name in ("code", "internal_code", "provider_hl7_id")
    )
    return actions.select(
        *MAPPING_COLUMNS,
        "facility_id",
        "action_type",
        "code_id",
        *new_codes,
        *extra_cols,
    )


def build_new_entry_values(queue_id: Column, settings: Settings) -> dict[str, Column]:
    """Build the queue column values that are set only on insert."""
    return {
        "queue_id": queue_id,
        "mapping_type": first_match(
            {family.mapping_type: is_in_family(family) for family in FAMILIES}
        ),
        "flag": lit(PROVIDER_FLAG),
        "is_implemented": lit(PENDING),
        "created_at": time_literal(settings.run_at),
    }


def get_queue_with_old_ids(before: Tables, after: Tables) -> DataFrame:
    """Return the full queue in ``after``, with ``old_queue_id`` set on rows that already existed in ``before``."""
    return after.read(QUEUE).withColumn("old_queue_id", before.id_if_present(QUEUE))

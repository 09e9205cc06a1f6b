"""Derive actions from gaps: decide which gaps are skipped, and whether the others need an insert or an update."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from crosswalk.families import MAPPING_COLUMNS
from crosswalk.functions.logic import first_match
from crosswalk.plans.rules import is_excluded
from crosswalk.plans.scope import Scope

INSERT = "Insert"
UPDATE = "Update"

EXCLUDED = "excluded"
NULL_INTERNAL_CODE = "null_internal_code"

ACTION_COLUMNS = [*MAPPING_COLUMNS, "facility_id", "action_type", "code_id", "new_code"]


def get_skip_reason(scope: Scope) -> Column:
    """Return the reason a gap is skipped, or null if it gets an action.

    A gap is skipped if it matches an exclusion rule; by default these list the specialties that some PM interfaces
    exclude. A PM row without an internal code does not count as an existing mapping but still blocks a new one, so it
    is left for staff to resolve.
    """
    exclusion_reason = (
        "excluded_specialty" if scope.settings.exclusion_rules is None else EXCLUDED
    )
    lacks_internal_code = (col("has_existing") == 0) & col("code_id").isNotNull()
    return first_match(
        {exclusion_reason: is_excluded(scope), NULL_INTERNAL_CODE: lacks_internal_code}
    )


def action_type() -> Column:
    """Return the action that closes a gap: an update of the current code row, or an insert if there is none."""
    return when(col("code_id").isNull(), INSERT).otherwise(UPDATE)


def build_required_actions(scope: Scope) -> DataFrame:
    """Build one action for each non-skipped gap of the working providers."""
    actionable_df = scope.gaps().filter(get_skip_reason(scope).isNull())
    return actionable_df.withColumn("action_type", action_type()).select(
        *ACTION_COLUMNS
    )

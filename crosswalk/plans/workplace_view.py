"""Incrementally maintain workplaces (provider-facility pairs) as the planning window slides and bookings are added.

Each workplace is stored with its last appointment date in the window. When the window advances, that date alone
determines whether the workplace has expired. Encounters are therefore read only for dates that are new to the window,
plus any appended folders: a daily run scans one day instead of two months.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from crosswalk.functions.clock import truncate_to_day
from crosswalk.operators.diffs import compute_row_changes
from crosswalk.operators.mutations import union_all
from crosswalk.records.appointments import WORKPLACE_KEY, filter_appointments
from crosswalk.settings import DateRange, Settings
from crosswalk.sources.schemas import SCHEMAS
from crosswalk.sources.scratch import stage
from crosswalk.sources.tables import TableFiles, Tables


def get_dated_workplaces(tables: Tables, settings: Settings) -> DataFrame:
    """Return ``(provider_id, facility_id, last_day)`` for each pair with an appointment in the window."""
    return _get_last_day_per_workplace(
        _get_appointment_days(tables.read("encounters"), settings, settings.window)
    )


def compute_workplace_changes(
    stored_workplaces: DataFrame,
    previous_window: DateRange,
    previous_files: TableFiles | None,
    tables: Tables,
    settings: Settings,
) -> DataFrame | None:
    """Return the row changes that refresh stored ``get_dated_workplaces`` output, or None if its inputs are unchanged.

    Falls back to a full recompute if encounters may have been updated or deleted, or if either window bound has moved
    backward. See ``compute_row_changes`` for the output format.

    Args:
        stored_workplaces: The previously computed workplaces.
        previous_window: The window they were computed for.
        previous_files: The encounter files they were computed from, or None if those folders have since changed.
        tables: The current table snapshot.
        settings: The settings with the new window.
    """
    current_window = settings.window
    current_files = tables.entries["encounters"]
    is_append_only = previous_files is not None and {*previous_files.folders()} <= {
        *current_files.folders()
    }
    if (
        not is_append_only
        or current_window.start < previous_window.start
        or current_window.end < previous_window.end
    ):
        return compute_row_changes(
            stored_workplaces, get_dated_workplaces(tables, settings), WORKPLACE_KEY
        )
    if (
        current_window == previous_window
        and previous_files.folders() == current_files.folders()
    ):
        return None

    new_batches = [
        _get_appointment_days(
            current_files.read_unshared(
                tables.spark, SCHEMAS["encounters"], previous_files
            ),
            settings,
            current_window,
        )
    ]
    if current_window.end > previous_window.end:
        added_range = DateRange(
            max(current_window.start, previous_window.end + timedelta(days=1)),
            current_window.end,
        )
        new_batches.append(
            _get_appointment_days(tables.read("encounters"), settings, added_range)
        )
    incoming_workplaces = stage(_get_last_day_per_workplace(union_all(new_batches)))
    has_expired = col("last_day") < current_window.start
    matched_workplaces = stored_workplaces.filter(~has_expired).join(
        incoming_workplaces, WORKPLACE_KEY, "left_semi"
    )
    before = union_all([stored_workplaces.filter(has_expired), matched_workplaces])
    after = _get_last_day_per_workplace(
        union_all([matched_workplaces, incoming_workplaces])
    )
    return compute_row_changes(before, after, WORKPLACE_KEY)


def _get_appointment_days(
    encounters: DataFrame, settings: Settings, date_range: DateRange
) -> DataFrame:
    return filter_appointments(encounters, settings, date_range).select(
        *WORKPLACE_KEY, truncate_to_day("enc_ts").alias("last_day")
    )


def _get_last_day_per_workplace(appointment_days: DataFrame) -> DataFrame:
    return appointment_days.groupBy(WORKPLACE_KEY).agg(
        F.max("last_day").alias("last_day")
    )

"""Appointments: the encounters that show where a provider works.

The encounter table is by far the largest and may contain exact duplicate rows. This module filters it at scan
time and aggregates it before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from crosswalk.functions.clock import truncate_to_day, is_in_date_range
from crosswalk.functions.text import is_one_of
from crosswalk.settings import DateRange, Settings

APPOINTMENT_TYPE = 1
WORKPLACE_KEY = ["provider_id", "facility_id"]


def is_booking() -> Column:
    """Return whether an encounter is a non-deleted booked visit, regardless of cancellation status."""
    return (col("enc_type") == APPOINTMENT_TYPE) & (col("deleted") == 0)


def is_cancelled(settings: Settings) -> Column:
    """Return whether an encounter was cancelled, or null if it has no status."""
    return is_one_of("status", settings.cancelled_status)


def is_appointment(settings: Settings) -> Column:
    """Return whether an encounter is a booking with a non-null status other than cancelled."""
    return is_booking() & ~is_cancelled(settings)


def filter_appointments(
    encounters: DataFrame, settings: Settings, date_range: DateRange | None = None
) -> DataFrame:
    """Return ``(encounter_id, provider_id, facility_id, enc_ts)`` for appointments with a provider, facility and time.

    Rows are not deduplicated, since most callers use aggregations that duplicates do not affect.
    """
    has_workplace_key = col("provider_id").isNotNull() & col("facility_id").isNotNull()
    time_filter = (
        col("enc_ts").isNotNull()
        if date_range is None
        else is_in_date_range("enc_ts", date_range)
    )
    return encounters.filter(
        is_appointment(settings) & has_workplace_key & time_filter
    ).select("encounter_id", *WORKPLACE_KEY, "enc_ts")


def workplaces(
    encounters: DataFrame, settings: Settings, date_range: DateRange
) -> DataFrame:
    """Return the distinct ``(provider_id, facility_id)`` pairs with an appointment in ``date_range``."""
    return (
        filter_appointments(encounters, settings, date_range)
        .select(*WORKPLACE_KEY)
        .distinct()
    )


def summarize_activity(unique_appointments: DataFrame) -> DataFrame:
    """Return the first and last appointment dates and the appointment count per provider and facility."""
    return unique_appointments.groupBy(*WORKPLACE_KEY).agg(
        F.min(truncate_to_day("enc_ts")).alias("first_appt"),
        F.max(truncate_to_day("enc_ts")).alias("last_appt"),
        count("*").alias("appointments"),
    )


def summarize_window_activity(encounters: DataFrame, settings: Settings) -> DataFrame:
    """Apply ``summarize_activity`` to the deduplicated appointments in the planning window."""
    return summarize_activity(
        filter_appointments(encounters, settings, settings.window).distinct()
    )

"""Build interface planning requests for scheduled runs and validate requests for the loaders."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number

from crosswalk.families import PM
from crosswalk.functions.clock import date_literal
from crosswalk.functions.logic import is_not_true, first_match
from crosswalk.records.interfaces import (
    Interfaces,
    read_automated_interface_rows,
    is_in_family,
    sort_for_planning,
    is_on_interfaces,
)
from crosswalk.settings import DEFAULTS, DateRange, Settings
from crosswalk.sources.schemas import DATE, ID, INT, TEXT, make_schema
from crosswalk.sources.tables import open_tables

# The only supported match method: a code is correct if it equals the provider's NPI.
MATCH_BY_NPI = 1

REQUEST_SCHEMA = make_schema(
    family=TEXT, interface_id=ID, match_method=INT, start_date=DATE, end_date=DATE
)


class Request(NamedTuple):
    """A request to plan one interface for providers with an appointment in a date range."""

    family: str
    interface_id: int | None
    match_method: int | None
    start_date: date | None
    end_date: date | None

    @property
    def key(self) -> tuple[str, int | None]:
        """The key of the requested interface."""
        return self.family, self.interface_id

    @property
    def days(self) -> DateRange:
        """The date range used to filter appointments."""
        return DateRange(self.start_date, self.end_date)


def build_standard_requests(
    interfaces: Interfaces, settings: Settings
) -> list[Request]:
    """Build one request per interface over the planning window, in planning order."""
    return [
        Request(*interface.key, MATCH_BY_NPI, *settings.window)
        for interface in sort_for_planning(interfaces)
    ]


def with_standard_request(interfaces: DataFrame, settings: Settings) -> DataFrame:
    """Add the match method and date range used by ``build_standard_requests``."""
    start, end = map(date_literal, settings.window)
    return interfaces.withColumns(
        {"match_method": lit(MATCH_BY_NPI), "start_date": start, "end_date": end}
    )


def validate_requests(
    requests: DataFrame, live_interfaces: Interfaces, settings: Settings
) -> DataFrame:
    """Add ``reject_reason``: the first check that a request fails, or null if it is accepted.

    Dates are validated only for PM requests. A Lab request without dates, or any request that ends before it
    starts, is accepted but matches no appointments.
    """
    reject_conditions = {
        "no_interface": col("interface_id").isNull(),
        "bad_start": is_in_family(PM)
        & is_not_true(col("start_date") <= date_literal(settings.run_date)),
        "bad_end": is_in_family(PM) & col("end_date").isNull(),
        "unknown_interface": is_not_true(is_on_interfaces(live_interfaces)),
        "bad_method": is_not_true(col("match_method") == MATCH_BY_NPI),
    }
    return requests.withColumn("reject_reason", first_match(reject_conditions))


def discover_interfaces(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the requests for a scheduled run: one per automated interface, numbered within its family."""
    automated_interfaces = read_automated_interface_rows(
        open_tables(spark, source), settings
    )
    ordinal = row_number().over(Window.partitionBy("family").orderBy("interface_id"))
    return with_standard_request(
        automated_interfaces.drop("is_live").withColumn("ordinal", ordinal), settings
    )

"""Immutable settings passed to every job: the run timestamp and site-specific business rules."""

from __future__ import annotations

import calendar
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple
from zoneinfo import ZoneInfo

from crosswalk.families import PM

# Specialties that are not assigned a code on the admissions feed.
ADMISSION_FEED_EXCLUSIONS = (
    "Dietician",
    "Emergency Medicine",
    "Hospitalist",
    "Pharm D",
    "Radiology",
    "Social Worker - Clinical",
)


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def shift_months(day: date, months: int) -> date:
    """Add calendar months to a date, clamping to the end of the target month if needed."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    last_day = month_end(date(year, month + 1, 1))
    return last_day.replace(day=min(day.day, last_day.day))


class DateRange(NamedTuple):
    """An inclusive range of calendar dates. The range is empty if either bound is None."""

    start: date | None
    end: date | None

    @classmethod
    def around(cls, day: date, months: int) -> DateRange:
        """Return the range extending ``months`` calendar months before and after ``day``."""
        return cls(shift_months(day, -months), shift_months(day, months))

    @classmethod
    def year_until(cls, day: date) -> DateRange:
        """Return the trailing twelve months ending on ``day``."""
        return cls(shift_months(day, -12) + timedelta(days=1), day)

    @property
    def label(self) -> str:
        """The range formatted as ``YYYYMMDD_YYYYMMDD``, for use in names."""
        return f"{self.start:%Y%m%d}_{self.end:%Y%m%d}"

    def days(self) -> list[date]:
        """Return every date in the range. Both bounds must be set."""
        return [
            self.start + timedelta(days=offset)
            for offset in range((self.end - self.start).days + 1)
        ]


class Condition(NamedTuple):
    """A predicate on one column of a gap. See ``crosswalk.plans.rules`` for the supported ``test`` values."""

    column: str
    test: str
    values: Sequence[str | int] = ()


class Rule(NamedTuple):
    """An exclusion rule that suppresses actions for gaps matching all of its conditions.

    It applies to interfaces matching ``family`` and ``interface_name``, where None is a wildcard.
    """

    rule_id: int
    family: str | None
    interface_name: str | None
    conditions: Sequence[Condition]


@dataclass(frozen=True)
class Settings:
    """Site-specific and run-specific configuration.

    Jobs never read the system clock, so results are deterministic for the same settings and tables. Scheduled runs
    should pass their own ``run_at``; the CLI uses the current time.

    Attributes:
        run_at: The run timestamp. Naive values are treated as UTC.
        time_zone: The time zone in which appointments and audit entries are stored.
        window_months: Months before and after the run date in which an appointment puts a provider in scope.
        lab_name_pattern: SQL ``LIKE`` pattern for the names of the automated lab interfaces.
        pm_name: The name of the automated PM interfaces.
        excluded_specialties: Specialties that are not assigned a code, keyed by PM interface name.
        exclusion_rules: Site-specific rules for excluding gaps. If set, they replace ``excluded_specialties``.
        system_user_name: The login recorded in the audit log for automated changes.
        excluded_group_ids: Permission groups whose members are excluded.
        office_pos: The place-of-service code of an office.
        retired_prefix: The prefix that staff add to a surname or facility code to mark it as retired.
        cancelled_status: The status of a cancelled encounter.
        placeholder_npi_prefixes: Prefixes that identify placeholder NPIs.
        acknowledge_updates: If false, a batch apply run marks only inserts as done. Updates stay pending, so
            every run applies and audits them again.
    """

    run_at: datetime = datetime(2024, 3, 31, 17)
    time_zone: str = "America/Chicago"
    window_months: int = 1
    lab_name_pattern: str = "R%demo_OG%"
    pm_name: str = "AdtFeed"
    excluded_specialties: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {"AdtFeed": ADMISSION_FEED_EXCLUSIONS}
    )
    exclusion_rules: Sequence[Rule] | None = None
    system_user_name: str = "system_user"
    excluded_group_ids: Sequence[int] = (58,)
    office_pos: int = 11
    retired_prefix: str = "zz"
    cancelled_status: str = "CANC"
    placeholder_npi_prefixes: Sequence[str] = ("9999999", "0000000")
    acknowledge_updates: bool = True

    def __post_init__(self) -> None:
        if self.run_at.tzinfo is not None:
            object.__setattr__(
                self, "run_at", self.run_at.astimezone(UTC).replace(tzinfo=None)
            )

    @property
    def rules(self) -> Sequence[Rule]:
        """The effective rules: ``exclusion_rules`` if set, otherwise one per interface with excluded specialties."""
        if self.exclusion_rules is not None:
            return self.exclusion_rules
        entries = enumerate(self.excluded_specialties.items(), 1)
        return [
            Rule(n, PM.name, name, [Condition("specialty", "in", values)])
            for n, (name, values) in entries
            if values
        ]

    @property
    def local_run_at(self) -> datetime:
        """The run timestamp as a naive datetime in the site's time zone."""
        return (
            self.run_at.replace(tzinfo=UTC)
            .astimezone(ZoneInfo(self.time_zone))
            .replace(tzinfo=None)
        )

    @property
    def run_date(self) -> date:
        """The run date in the site's time zone."""
        return self.local_run_at.date()

    @property
    def window(self) -> DateRange:
        """The planning window: the date range in which an appointment puts its provider in scope."""
        return DateRange.around(self.run_date, self.window_months)


DEFAULTS = Settings()

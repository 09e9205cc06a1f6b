"""Tests for the reports on small synthetic clinics, using hand-computed expected rows instead of reference SQL."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from crosswalk import LAB, PM
from crosswalk.jobs import JOBS
from tests.support.clinic import NPI, SYSTEM_USER_ID, ClinicBuilder
from tests.support.tables import to_multiset

OTHER_NPI = "1700000004"
ONE_MICROSECOND = timedelta(microseconds=1)
APRIL_1 = datetime(2024, 4, 1, 9)


@pytest.fixture
def clinic():
    return ClinicBuilder()


@pytest.fixture
def expect(spark, clinic, tmp_path):
    """Return a helper that runs a job on the clinic and checks its output rows, optionally filtered by a condition."""

    def assert_job_output(job_name, expected, condition="true"):
        assert to_multiset(
            JOBS[job_name](spark, clinic.write(tmp_path / job_name)).filter(condition)
        ) == Counter(expected)

    return assert_job_output


def add_encounter(clinic, provider_id, facility_id, enc_ts=APRIL_1, status="PEN"):
    row = {
        "provider_id": provider_id,
        "facility_id": facility_id,
        "enc_ts": enc_ts,
        "status": status,
    }
    clinic.add(
        "encounters",
        encounter_id=1000 + len(clinic.rows["encounters"]),
        enc_type=1,
        deleted=0,
        **row,
    )


def add_audit_entry(clinic, provider_id, updated_at, value, user_id=SYSTEM_USER_ID):
    row = {
        "key_field": provider_id,
        "updated_at": updated_at,
        "value": value,
        "user_id": user_id,
    }
    clinic.add(
        "audit_log", interface_id=1, interface_type=LAB.interface_type, flag="D", **row
    )


def add_implemented_queue_entry(clinic, provider_id, applied_at, code=NPI, **overrides):
    clinic.enqueue(
        LAB, provider_id, code, is_implemented=1, modified_at=applied_at, **overrides
    )


def test_interface_coverage(clinic, expect):
    clinic.add_provider(100, labs=(1, 2))
    clinic.add_provider(101, pm=())
    clinic.add_code(100, NPI, pm=())
    clinic.add_code(101, "BAD", pm=())
    expect(
        "interface_coverage",
        [
            ("facility", "lab", 1, 100, 1, 1, 0, 0, 1, 1.0),
            ("facility", "lab", 1, 101, 1, 0, 0, 1, 1, 0.0),
            ("facility", "lab", 2, 100, 1, 0, 1, 0, 1, 0.0),
            ("facility", "pm", 1, 100, 1, 0, 1, 0, 1, 0.0),
            ("interface", "lab", 1, None, 2, 1, 0, 1, 2, 0.5),
            ("interface", "lab", 2, None, 1, 0, 1, 0, 1, 0.0),
            ("interface", "pm", 1, None, 1, 0, 1, 0, 1, 0.0),
            ("family", "lab", None, None, 3, 1, 1, 1, 2, 1 / 3),
            ("family", "pm", None, None, 1, 0, 1, 0, 1, 0.0),
            ("all", None, None, None, 4, 1, 2, 1, 2, 0.25),
        ],
    )


def test_provider_outcomes(clinic, expect):
    cases = {
        "no_account": {"user": {"user_id": 404}},
        "inactive_account": {"user": {"last_name": None}, "provider": {"npi": None}},
        "no_home": {"provider": {"facility_id": 0, "npi": None}},
        "bad_npi": {"provider": {"npi": "123456789 "}},
        "excluded_group": {"pm": ()},
        "facility_not_ready": {
            "facility": {"hl7_id": "X"},
            "encounter": {"status": "CANC"},
        },
        "no_appointment": {"encounter": {"status": None}},
        "correct": {"provider": {"hl7_id": NPI, "specialty": "Radiology"}},
        "excluded_specialty": {"provider": {"specialty": "Radiology"}},
        "null_internal_code": {},
        "update": {},
        "insert": {},
    }
    for provider_id, overrides in enumerate(cases.values(), 100):
        clinic.add_provider(provider_id, **overrides)
    clinic.add("group_members", user_id=104, group_id=58)
    for provider_id, code in {107: NPI, 109: None, 110: NPI}.items():
        clinic.add_code(provider_id, code)
    expected = [
        ("pm", 1, provider_id, outcome)
        for provider_id, outcome in enumerate(cases, 100)
    ]
    expect("provider_outcomes", expected, "family = 'pm' AND interface_id = 1")


def test_appointments_at_risk(clinic, expect):
    noon = datetime(2024, 3, 31, 12)
    may_1 = datetime(2024, 5, 1)
    clinic.add_provider(100, labs=(1, 2))
    for enc_ts in (
        noon - ONE_MICROSECOND,
        noon,
        APRIL_1,
        may_1 - ONE_MICROSECOND,
        may_1,
    ):
        add_encounter(clinic, 100, 100, enc_ts)
    clinic.rows["encounters"] *= 2
    enc_ts_by_id = {
        1002: noon,
        100: APRIL_1,
        1003: APRIL_1,
        1004: may_1 - ONE_MICROSECOND,
    }
    expect(
        "appointments_at_risk",
        [
            (enc_id, 100, 100, enc_ts, 1, 2, rank)
            for rank, (enc_id, enc_ts) in enumerate(enc_ts_by_id.items(), 1)
        ],
    )


def test_visiting_provider_gaps(clinic, expect):
    clinic.add_provider(100, pm=())
    clinic.add_provider(101, pm=(), labs=(1, 2))
    add_encounter(clinic, 100, 101)
    add_encounter(clinic, 100, 101, datetime(2024, 3, 5))
    first_appt = date(2024, 3, 5)
    expect(
        "visiting_provider_gaps",
        [
            ("lab", 1, 100, 101, 100, first_appt, 2, 1),
            ("lab", 2, 100, 101, 100, first_appt, 2, 0),
        ],
    )


def test_unready_facility_impact(clinic, expect):
    clinic.add_provider(100, facility={"hl7_id": None})
    clinic.add_provider(101, facility={"code": "NEW", "hl7_id": "new "})
    clinic.add_provider(102, facility={"code": "NEW"}, encounter={"status": "CANC"})
    clinic.add_provider(103, facility={"code": "NEW"})
    clinic.add_provider(104, facility={"hl7_id": "f104 "})
    add_encounter(clinic, 101, 101)
    expect(
        "unready_facility_impact",
        [
            (1, 101, "external_code", 1, 2, 1),
            (1, 100, "hl7_id", 1, 1, 2),
            (1, 103, "both", 1, 1, 3),
            (1, 102, "both", 0, 0, 4),
        ],
    )


def test_gap_counts_by_run_date(clinic, expect):
    # A month after 30 April is 30 May, and three months before 31 August is 31 May.
    clinic.add_provider(100, pm=(), encounter={"enc_ts": datetime(2023, 5, 31)})
    month_ends = {
        month: date(2023, month, day)
        for month, day in {4: 30, 5: 31, 6: 30, 7: 31, 8: 31}.items()
    }
    matching_windows = [(5, 1), (6, 1), (4, 3), (5, 3), (6, 3), (7, 3), (8, 3)]
    expect(
        "gap_counts_by_run_date",
        [
            ("lab", 1, month_ends[month], window_months, 1, 1)
            for month, window_months in matching_windows
        ],
        "gaps > 0",
    )


def test_stale_pending_actions(clinic, expect):
    for provider_id in (100, 101):
        clinic.add_provider(provider_id)
    for provider_id, code in [(100, "OLDER"), (100, "BAD"), (101, f"{NPI} ")]:
        clinic.add_code(provider_id, code)
    clinic.enqueue(LAB, 100, lab_interface_id=7)
    for provider_id, code, code_id in [
        (404, NPI, None),
        (100, NPI, 9),
        (100, "X", 2),
        (101, NPI, 3),
        (100, NPI, 1),
    ]:
        clinic.enqueue(LAB, provider_id, code, code_id)
    clinic.enqueue(LAB, 100)
    clinic.enqueue(LAB, 100, code_id=2)
    expect(
        "stale_pending_actions",
        [
            (1, "lab", 7, 100, None, "dead_interface"),
            (2, "lab", 1, 404, None, "ineligible_provider"),
            (3, "lab", 1, 100, 2, "code_gone"),
            (4, "lab", 1, 100, 2, "outdated_value"),
            (5, "lab", 1, 101, 3, "already_present"),
            (6, "lab", 1, 100, 2, "wrong_target"),
            (7, "lab", 1, 100, 2, "wrong_target"),
            (8, "lab", 1, 100, 2, "valid"),
        ],
    )


def test_mapping_drift(clinic, expect):
    for provider_id, code in [(100, "EDITED"), (101, NPI), (101, None), (102, "ab ")]:
        clinic.add_code(provider_id, code)
    for provider_id, code, code_id in [
        (100, NPI, 1),
        (101, NPI, 2),
        (102, "EARLIER", 4),
        (102, "AB", 4),
        (103, NPI, 9),
    ]:
        add_implemented_queue_entry(clinic, provider_id, APRIL_1, code, code_id=code_id)
    expect(
        "mapping_drift",
        [
            ("lab", 1, 100, 1, APRIL_1, NPI, 1, "EDITED", "edited"),
            ("lab", 1, 101, 2, APRIL_1, NPI, 3, None, "replaced"),
            ("lab", 1, 103, 5, APRIL_1, NPI, None, None, "removed"),
        ],
    )


def test_home_facility_mismatch_breaks_ties_by_home_facility_then_lowest_id(
    clinic, expect
):
    for provider_id in (100, 101, 102):
        clinic.add_provider(provider_id)
    clinic.add_provider(103, facility={"code": "ZZ closed"})
    for provider_id, facility_id in [
        (101, 100),
        *[(102, 100), (102, 101), (100, 103)] * 2,
        (103, 100),
    ]:
        add_encounter(clinic, provider_id, facility_id)
    expect(
        "home_facility_mismatch", [(102, 102, 100, 2, 1, 5), (103, 103, 100, 1, 0, 1)]
    )


def test_provider_activity_periods_split_on_gaps_over_60_days(clinic, expect):
    for enc_ts in [
        datetime(2023, 1, 1),
        datetime(2023, 3, 2),
        datetime(2023, 3, 2, 23, 59),
        datetime(2023, 5, 2),
    ]:
        add_encounter(clinic, 100, 7, enc_ts)
    add_encounter(clinic, 100, 7, datetime(2023, 4, 1), status="canc ")
    expect(
        "provider_activity_periods",
        [
            (100, 7, 1, date(2023, 1, 1), date(2023, 3, 2), 2, 3),
            (100, 7, 2, date(2023, 5, 2), date(2023, 5, 2), 1, 1),
        ],
    )


def test_npi_quality(clinic, expect):
    # The Luhn sum of 80840 123456789 is 67, so the check digit has to be 3.
    cases = [
        ("1234567893", "valid", 2),
        ("1234567893  ", "valid", 2),
        ("1234567890", "bad_check_digit", 1),
        (" 123456789", "not_digits", None),
        ("123456789٣", "not_digits", None),
        ("9999999abc", "placeholder", None),
        ("1234567893\t", "bad_length", None),
        ("  ", "missing", None),
        (None, "missing", None),
    ]
    for provider_id, (npi, *_) in enumerate(cases):
        clinic.add("providers", provider_id=provider_id, npi=npi)
    expect(
        "npi_quality", [(provider_id, *case) for provider_id, case in enumerate(cases)]
    )


def test_wrong_code_causes(clinic, expect):
    cases = {
        " ": "empty",
        "12345\xa067893\t": "white_space",
        "2134567893": "swapped",
        "123456789": "typo",
        "1234567899": "typo",
        OTHER_NPI: "other_provider",
        "3214567893": "other",
    }
    clinic.add("providers", provider_id=99, npi=OTHER_NPI)
    for provider_id, code in enumerate([*cases, f"{NPI} "], 1):
        clinic.add("providers", provider_id=provider_id, npi=NPI)
        clinic.add_code(provider_id, code, pm=())
    expected = [
        ("lab", row_id, 1, row_id, code, NPI, cause)
        for row_id, (code, cause) in enumerate(cases.items(), 1)
    ]
    expect("wrong_code_causes", expected)


def test_shared_code_collisions(clinic, expect):
    for item_id, code in [
        (4, "tbd"),
        (4, "X"),
        (3, "TBD"),
        (1, "tbd "),
        (2, "Tbd"),
        (5, " tbd"),
        (6, " "),
        (7, " "),
    ]:
        clinic.add_code(item_id, code, pm=())
    clinic.add_code(8, "tbd", "F")
    clinic.add_code(9, "tbd", labs=(2,))
    expect("shared_code_collisions", [("lab", 1, "D", "tbd", 3, 1, 2)])


def test_provider_code_conflicts(clinic, expect):
    for provider_id, (pm_code, lab_code) in enumerate(
        [("X", NPI), ("B", "A"), ("a", "A ")]
    ):
        clinic.add("providers", provider_id=provider_id, npi=NPI)
        clinic.add_code(provider_id, pm_code, pm=(1, 7, 8), labs=())
        clinic.add_code(provider_id, lab_code, pm=())
    clinic.add_code(0, NPI, pm=(), labs=(2,))
    expect("provider_code_conflicts", [(0, 3, 2, NPI, 2, 1), (1, 2, 2, "a", 1, 0)])


def test_retired_item_codes(clinic, expect):
    accounts = [
        {"deleted": 1, "status": 1},
        {"status": 1},
        {"last_name": "ZZOber"},
        {"status": None},
    ]
    for provider_id, account in enumerate(accounts, 100):
        clinic.add_provider(
            provider_id,
            pm=(),
            user=account,
            facility={"deleted": int(provider_id == 103)},
        )
        clinic.add_code(provider_id, NPI, pm=(7,))
    clinic.add_code(404, NPI, pm=())
    clinic.add_code(103, "F103", "F", pm=())
    expect(
        "retired_item_codes",
        [
            ("lab", 1, 1, "D", 100, "deleted", APRIL_1.date()),
            ("lab", 2, 1, "D", 101, "inactive", APRIL_1.date()),
            ("lab", 3, 1, "D", 102, "renamed", APRIL_1.date()),
            ("lab", 5, 1, "D", 404, "unknown", None),
            ("lab", 6, 1, "F", 103, "deleted", APRIL_1.date()),
        ],
    )


def test_orphan_references(clinic, expect):
    clinic.add("facilities", facility_id=5, deleted=1)
    for user_id in (SYSTEM_USER_ID, 0, 0, 404, None):
        clinic.add("group_members", user_id=user_id, group_id=1)
    for flag in ("f ", "D", "X"):
        clinic.add_code(5, "CODE", flag, pm=())
    expected = [
        ("group_members.user_id", 5, 1, 3, 2),
        ("lab_codes.interface_id", 3, 0, 0, 0),
        ("lab_codes.item_id", 2, 0, 1, 1),
    ]
    expect("orphan_references", expected, "checked_rows > 0")


def test_conflicting_pending_writes(clinic, expect):
    for family, provider_id, code, code_id in [
        *[
            (PM, 100, "ab", 1),
            (PM, 100, "AB ", None),
            (PM, 101, None, 1),
            (LAB, 100, "X", 1),
        ],
        *[
            (LAB, 102, "A", None),
            (LAB, 102, "B", None),
            (LAB, None, "A", None),
            (LAB, None, "B", None),
        ],
    ]:
        clinic.enqueue(family, provider_id, code, code_id)
    expected = [
        ("hl7", 2, "pm", 1, 2, 1, "AB "),
        ("update", 3, "pm", 1, 2, 2, None),
        ("insert", 6, "lab", 5, 2, 2, "B"),
    ]
    expect("conflicting_pending_writes", expected)


def test_queue_backlog_daily(clinic, expect):
    clinic.enqueue(LAB, 100, created_at=datetime(2020, 1, 1))
    add_implemented_queue_entry(
        clinic,
        101,
        datetime(2024, 3, 31),
        created_at=datetime(2024, 3, 30) - ONE_MICROSECOND,
    )
    add_implemented_queue_entry(
        clinic, 102, datetime(2024, 3, 29), created_at=datetime(2024, 3, 30)
    )
    counts_by_day = {28: (0, 0, 1), 29: (1, 0, 2), 30: (0, 0, 2), 31: (0, 1, 1)}
    expected = [
        ("lab", 1, date(2024, 3, day), *counts_by_day[day]) for day in counts_by_day
    ]
    expect("queue_backlog_daily", expected, "queue_day > '2024-03-27'")


def test_queue_turnaround(clinic, expect):
    for applied_at in (
        datetime(2024, 3, 2, 9),
        datetime(2024, 3, 2, 9, 30),
        datetime(2024, 3, 1, 8),
        None,
    ):
        add_implemented_queue_entry(clinic, 100, applied_at)
    clinic.enqueue(LAB, 100, created_at=datetime(2024, 3, 31, 15, 30))
    clinic.enqueue(LAB, 100, is_implemented=2)
    expect(
        "queue_turnaround", [("lab", 1, date(2024, 3, 1), 5, 1, 2, 1, 24.25, 24.5, 1.5)]
    )


def test_recurring_gaps(clinic, expect):
    first_ts, second_ts, third_ts = (datetime(2024, 3, day) for day in (2, 3, 4))
    add_implemented_queue_entry(clinic, 100, first_ts)
    add_implemented_queue_entry(
        clinic,
        100,
        second_ts,
        created_at=first_ts + timedelta(seconds=91) - ONE_MICROSECOND,
    )
    clinic.enqueue(LAB, 100, created_at=third_ts)
    clinic.enqueue(LAB, 100, created_at=third_ts + ONE_MICROSECOND)
    add_implemented_queue_entry(clinic, 101, first_ts + ONE_MICROSECOND)
    clinic.enqueue(LAB, 101, created_at=first_ts)
    expect("recurring_gaps", [("lab", 1, 100, 4, 2, 90, third_ts, 1)])


def test_unaudited_actions_use_local_time_across_dst_fall_back(clinic, expect):
    # DST ends at 07:00 UTC, when the site's local time goes back from 02:00 to 01:00.
    applied_at = datetime(2023, 11, 5, 7)
    applied_at_local = datetime(2023, 11, 5, 1)
    minute = timedelta(seconds=60)
    audit_entries = [
        (-minute, NPI),
        (minute, NPI),
        (minute + ONE_MICROSECOND, NPI),
        (59.5 * minute, NPI),
        (0 * minute, f"{NPI} "),
    ]
    for provider_id, (offset, value) in enumerate(audit_entries):
        add_implemented_queue_entry(clinic, provider_id, applied_at)
        add_audit_entry(clinic, provider_id, applied_at_local + offset, value)
    add_implemented_queue_entry(clinic, 0, None)
    expect(
        "unaudited_actions",
        [
            (3, "lab", 1, 2, applied_at_local, "no_entry"),
            (4, "lab", 1, 3, applied_at_local, "no_entry"),
            (5, "lab", 1, 4, applied_at_local, "other_value"),
            (6, "lab", 1, 0, None, "no_time"),
        ],
    )


def test_mapping_history(clinic, expect):
    days = {day: datetime(2024, 3, day) for day in range(1, 7)}
    for day, value in [
        (1, "A"),
        (2, "A"),
        (2, "A"),
        (3, "A"),
        (3, "a"),
        (3, None),
        (4, None),
        (5, None),
        (6, "A"),
    ]:
        add_audit_entry(clinic, 100, days[day], value)
    periods = [("A", days[1], days[3], 2), ("a", days[3], days[4], 1)]
    periods += [(None, days[4], days[6], 2), ("A", days[6], None, 1)]
    expect(
        "mapping_history",
        [
            ("lab", 1, 100, period_number, *period)
            for period_number, period in enumerate(periods, 1)
        ],
    )


def test_lab_code_at_appointment(clinic, expect):
    clinic.add_provider(
        100, labs=(1, 1, 2, 7), encounter={"enc_ts": datetime(2024, 3, 31, 12)}
    )
    wrong_from = datetime(2024, 3, 5)
    correct_from = datetime(2024, 3, 9)
    add_audit_entry(clinic, 100, wrong_from, "BAD")
    add_audit_entry(clinic, 100, correct_from, f"{NPI} ")
    for enc_ts in (
        wrong_from - ONE_MICROSECOND,
        wrong_from,
        correct_from - ONE_MICROSECOND,
        correct_from,
    ):
        add_encounter(clinic, 100, 100, enc_ts)
    add_encounter(clinic, 404, 100, correct_from)
    march = date(2024, 3, 1)
    expect(
        "lab_code_at_appointment",
        [(1, 100, march, 4, 1, 1, 2), (2, 100, march, 4, 4, 0, 0)],
    )


def test_manual_overrides_use_inclusive_720_hour_window(clinic, expect):
    set_at = datetime(2024, 1, 1)
    window_end = set_at + timedelta(hours=720)
    add_audit_entry(clinic, 100, set_at, "A")
    add_audit_entry(clinic, 100, set_at, "B", user_id=None)
    for updated_at, value in [
        (set_at, "X"),
        (set_at + ONE_MICROSECOND, "b "),
        *[(window_end, "A")] * 2,
        (window_end + ONE_MICROSECOND, "X"),
    ]:
        add_audit_entry(clinic, 100, updated_at, value, user_id=5)
    expect("manual_overrides", [("lab", 1, 100, 5, window_end, "A", set_at, "B")])


def test_skipped_gaps(clinic, expect):
    clinic.add_provider(100, provider={"specialty": "PHARM D"})
    clinic.add_provider(101)
    clinic.add_code(101, None)
    clinic.add_provider(102)
    expect(
        "skipped_gaps",
        [
            ("pm", 1, 100, 100, "PHARM D", None, "excluded_specialty"),
            ("pm", 1, 101, 101, "Cardiology", 3, "null_internal_code"),
        ],
    )


def test_unconnected_facilities(clinic, expect):
    clinic.add_provider(100, labs=(7,), facility={"hl7_id": "unready, but known"})
    clinic.add_provider(101, pm=(), facility={"name": "Hill"})
    clinic.add_provider(102, pm=(), labs=(), encounter={"status": "CANC"})
    expect(
        "unconnected_facilities",
        [("lab", 100, None, "F100", 1), ("pm", 101, "Hill", "F101", 1)],
    )


def test_hl7_side_effects(clinic, expect):
    for provider_id, codes in {100: [NPI, "OLD"], 101: ["OLD", f"{NPI} "]}.items():
        clinic.add_provider(provider_id, pm=(), provider={"hl7_id": NPI})
        clinic.add_code(provider_id, NPI, pm=(2, 7))
        for code in codes:
            clinic.enqueue(PM, provider_id, code)
    expect("hl7_side_effects", [(2, 100, 1, NPI, "OLD", 2)])


def test_plan_report(clinic, expect):
    clinic.add("lab_interfaces", interface_id=3, name="Closed", deleted=1)
    clinic.add_provider(100, pm=())
    clinic.add_provider(101, pm=())
    clinic.add_provider(102, labs=(), provider={"specialty": "x" * 61})
    clinic.enqueue(LAB, 101)
    expect(
        "plan_report",
        [
            ("lab", 1, "planned", 0, 1, 1),
            ("lab", 2, "planned", 0, 0, 0),
            ("lab", 3, "unknown_interface", 0, 0, 0),
            ("pm", 1, "constraint_violation", 1, 1, 0),
            ("pm", 2, "planned", 0, 0, 0),
        ],
    )

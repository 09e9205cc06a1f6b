"""Tests for the planning rules, using one provider per rule and hand-computed expected actions for each family."""

from datetime import datetime

import pytest

from crosswalk import Settings
from crosswalk.plans.dry_run import mapping_actions
from tests.support.clinic import NPI, ClinicBuilder
from tests.support.tables import to_dicts, values

INSERT = ("Insert", NPI)
UPDATE = ("Update", NPI)
NOTHING = None
PLACEHOLDER_NPI = "9999999001"

# Each case is (overrides to an eligible provider with no code, expected PM action, expected Lab action).
CASES = {
    "nothing": ({}, INSERT, INSERT),
    "code and HL7 id are right": (
        {"codes": [NPI], "provider": {"hl7_id": NPI}},
        NOTHING,
        NOTHING,
    ),
    "right but for trailing spaces": (
        {"codes": [f"{NPI} "], "provider": {"hl7_id": NPI}},
        NOTHING,
        NOTHING,
    ),
    "right but for a leading space": (
        {"codes": [f" {NPI}"], "provider": {"hl7_id": NPI}},
        UPDATE,
        UPDATE,
    ),
    "only the code is right": ({"codes": [NPI]}, UPDATE, NOTHING),
    "wrong code": ({"codes": ["BAD"]}, UPDATE, UPDATE),
    "newest version is wrong": (
        {"codes": [NPI, "BAD"], "provider": {"hl7_id": NPI}},
        UPDATE,
        UPDATE,
    ),
    "newest version is right": (
        {"codes": ["BAD", NPI], "provider": {"hl7_id": NPI}},
        NOTHING,
        NOTHING,
    ),
    "code row without values": ({"codes": [None]}, NOTHING, UPDATE),
    "null NPI": ({"provider": {"npi": None}}, NOTHING, NOTHING),
    "blank NPI": ({"provider": {"npi": " " * 10}}, NOTHING, NOTHING),
    "short NPI": ({"provider": {"npi": NPI[1:]}}, NOTHING, NOTHING),
    "long NPI": ({"provider": {"npi": f"{NPI}0"}}, NOTHING, NOTHING),
    "padded NPI": ({"provider": {"npi": f"{NPI}  "}}, INSERT, INSERT),
    "NPI with a leading space": (
        {"provider": {"npi": " 123456789"}},
        *[("Insert", "123456789")] * 2,
    ),
    "placeholder everywhere": (
        {
            "codes": [PLACEHOLDER_NPI],
            "provider": {"npi": PLACEHOLDER_NPI, "hl7_id": PLACEHOLDER_NPI},
        },
        *[("Update", PLACEHOLDER_NPI)] * 2,
    ),
    "no home": ({"provider": {"facility_id": 0}}, NOTHING, NOTHING),
    "excluded specialty": ({"provider": {"specialty": "radiology "}}, NOTHING, INSERT),
    "retired surname": ({"user": {"last_name": "ZZTest"}}, NOTHING, NOTHING),
    "null surname": ({"user": {"last_name": None}}, NOTHING, NOTHING),
    "inactive account": ({"user": {"status": 1}}, NOTHING, NOTHING),
    "staff account": ({"user": {"user_type": 2}}, NOTHING, NOTHING),
    "deleted account": ({"user": {"deleted": 1}}, NOTHING, NOTHING),
    "excluded group": ({"groups": [58, 58]}, NOTHING, NOTHING),
    "other groups": ({"groups": [7, None]}, INSERT, INSERT),
    "deleted office": ({"facility": {"deleted": 1}}, NOTHING, NOTHING),
    "hospital": ({"facility": {"pos": 21}}, NOTHING, NOTHING),
    "retired office": ({"facility": {"code": "zzF"}}, NOTHING, NOTHING),
    "blank office HL7 id": ({"facility": {"hl7_id": " "}}, NOTHING, INSERT),
    "no lab link": ({"labs": ()}, INSERT, NOTHING),
    "appointment elsewhere": ({"encounter": {"facility_id": 100}}, NOTHING, NOTHING),
    "cancelled": ({"encounter": {"status": "canc"}}, NOTHING, NOTHING),
    "null status": ({"encounter": {"status": None}}, NOTHING, NOTHING),
    "first moment of the window": (
        {"encounter": {"enc_ts": datetime(2024, 2, 29)}},
        INSERT,
        INSERT,
    ),
    "last minute of the window": (
        {"encounter": {"enc_ts": datetime(2024, 4, 30, 23, 59)}},
        INSERT,
        INSERT,
    ),
    "just before the window": (
        {"encounter": {"enc_ts": datetime(2024, 2, 28, 23, 59)}},
        NOTHING,
        NOTHING,
    ),
    "just after the window": (
        {"encounter": {"enc_ts": datetime(2024, 5, 1)}},
        NOTHING,
        NOTHING,
    ),
}
PROVIDER_ID_BY_CASE = {
    case: provider_id for provider_id, case in enumerate(CASES, start=100)
}


@pytest.fixture(scope="module")
def actions(spark, tmp_path_factory):
    clinic = ClinicBuilder()
    clinic.add("group_members", user_id=None, group_id=58)
    for case, provider_id in PROVIDER_ID_BY_CASE.items():
        overrides = dict(CASES[case][0])
        for code in overrides.pop("codes", ()):
            clinic.add_code(provider_id, code)
        for group_id in overrides.pop("groups", ()):
            clinic.add("group_members", user_id=provider_id, group_id=group_id)
        clinic.add_provider(provider_id, **overrides)
    action_rows = to_dicts(
        mapping_actions(spark, clinic.write(tmp_path_factory.mktemp("rules")))
    )
    return {
        (row["provider_id"], row["family"]): (row["action_type"], row["new_code"])
        for row in action_rows
    }


@pytest.mark.parametrize("case", CASES)
def test_plans_expected_action(actions, case):
    _, *expected = CASES[case]
    assert [
        actions.get((PROVIDER_ID_BY_CASE[case], family)) for family in ("pm", "lab")
    ] == expected


def test_all_site_rules_are_configurable(spark, tmp_path):
    settings = Settings(
        run_at=datetime(2024, 7, 1),
        window_months=3,
        lab_name_pattern="north%",
        pm_name="Billing",
        excluded_specialties={"billing ": ["Podiatry"]},
        excluded_group_ids=[1],
        office_pos=22,
        retired_prefix="old",
        cancelled_status="X",
        placeholder_npi_prefixes=[],
    )
    clinic = ClinicBuilder()
    clinic.add("pm_interfaces", interface_id=3, name="Billing", deleted=0)
    clinic.add("lab_interfaces", interface_id=3, name="North Lab", deleted=0)
    site_overrides = {"pm": (1, 3), "labs": (1, 3), "facility": {"pos": 22}}
    clinic.add_provider(
        100, **site_overrides, user={"last_name": "zz"}, encounter={"status": "CANC"}
    )
    clinic.add_provider(101, **site_overrides, provider={"specialty": "Podiatry"})
    clinic.add_provider(102, **site_overrides, user={"last_name": "OLDham"})
    clinic.add_provider(103, **site_overrides, encounter={"status": "x"})
    clinic.add_provider(
        104,
        **site_overrides,
        provider={"npi": PLACEHOLDER_NPI, "hl7_id": PLACEHOLDER_NPI},
    )
    clinic.add_code(104, PLACEHOLDER_NPI, pm=[3], labs=[3])
    clinic.add_provider(105, **site_overrides)
    clinic.add("group_members", user_id=105, group_id=1)
    actions_df = mapping_actions(spark, clinic.write(tmp_path), settings).filter(
        "interface_id = 3"
    )
    assert values(actions_df, "provider_id", "family") == [
        (100, "lab"),
        (100, "pm"),
        (101, "lab"),
    ]

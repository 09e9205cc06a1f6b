"""Tests for validating planning requests and loading the queue."""

from datetime import date

import pytest

from crosswalk import PM
from crosswalk.operators.literals import create_parameter_table
from crosswalk.plans.regions import plan_regions
from crosswalk.plans.requests import REQUEST_SCHEMA, Request, validate_requests
from crosswalk.records.interfaces import Interface
from crosswalk.records.queue import entries
from crosswalk.settings import DEFAULTS
from crosswalk.sources.tables import open_tables
from tests.support.clinic import NPI, ClinicBuilder
from tests.support.tables import to_dicts, values

START, END = date(2024, 2, 29), date(2024, 4, 30)
TOMORROW = date(2024, 4, 1)


def test_reject_reason_is_first_failed_validation(spark):
    expected = {
        Request("pm", None, 2, None, None): "no_interface",
        Request("pm", 7, 2, None, None): "bad_start",
        Request("pm", 1, 1, TOMORROW, END): "bad_start",
        Request("pm", 7, 2, START, None): "bad_end",
        Request("pm", 2, 2, START, END): "unknown_interface",
        Request("pm", 1, 2, START, END): "bad_method",
        Request("lab", 2, None, START, END): "bad_method",
        Request("pm", 1, 1, date(2024, 3, 31), START): None,
        Request("lab", 2, 1, TOMORROW, None): None,
    }
    active_interfaces = [
        Interface("pm", 1, "AdtFeed", True),
        Interface("lab", 2, None, True),
    ]
    result_df = validate_requests(
        create_parameter_table(spark, expected, REQUEST_SCHEMA),
        active_interfaces,
        DEFAULTS,
    )
    assert {
        Request(*row[:-1]): row.reject_reason for row in result_df.collect()
    } == expected


@pytest.fixture
def clinic_with_broken_gap(tmp_path):
    """Write a clinic where a gap on PM interface 1 violates a constraint but would not produce an action."""
    clinic = ClinicBuilder()
    clinic.add("pm_interfaces", interface_id=3, name="AdtFeed", deleted=1)
    clinic.add_provider(100, pm=(1, 2, 3), labs=(1, 2))
    clinic.add_provider(101, labs=(), provider={"specialty": None})
    clinic.add_code(101, None)
    return clinic.write(tmp_path)


def test_regions_with_overlapping_ids_are_isolated(spark, tmp_path):
    north = ClinicBuilder()
    south = ClinicBuilder()
    west = ClinicBuilder()
    north.add_provider(100, pm=())
    south.add_provider(100, pm=(), provider={"npi": "1700000004"})
    south.add_code(100, "BAD")
    west.add_provider(100, pm=(), encounter={"status": "CANC"})
    sources = {
        region: clinic.write(tmp_path / str(region))
        for region, clinic in enumerate([north, south, west])
    }
    actions_df = plan_regions(spark, sources, str(tmp_path / "store"))
    assert values(actions_df, "region_id", "action_type", "new_code") == [
        (0, "Insert", NPI),
        (1, "Update", "1700000004"),
    ]
    assert (
        len(
            to_dicts(
                open_tables(spark, str(tmp_path / "store")).read("regional_actions")
            )
        )
        == 2
    )

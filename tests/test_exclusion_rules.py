"""Tests for site-specific exclusion rule tables."""

import pytest

from crosswalk import Settings
from crosswalk.operators.literals import create_parameter_table
from crosswalk.plans.dry_run import mapping_actions
from crosswalk.plans.rules import RULE_SCHEMA, get_matched_rule_ids, read_rules
from crosswalk.plans.scope import GAP_SCHEMA, Scope
from crosswalk.records.interfaces import Interface
from crosswalk.records.queue import entries
from crosswalk.reports.coverage import provider_outcomes
from tests.support.clinic import NPI
from tests.support.tables import values


def create_rules_df(spark, *rows):
    return create_parameter_table(spark, rows, RULE_SCHEMA)


def test_rule_operators_handle_strings_numbers_and_nulls(spark):
    gaps = [
        ("pm", 1, 100, 7, "Bay-1 ", "RADIOLOGY ", NPI, 1, 2**40),
        ("lab", 1, 200, 8, " B2", None, NPI, 0, None),
    ]
    cases = [
        ((None, None, "specialty", "in", ["x", "Radiology  "]), [100]),
        ((None, None, "specialty", "not_in", ["Urology"]), [100]),
        ((None, None, "specialty", "is_null", None), [200]),
        ((None, None, "facility_code", "starts_with", ["z", "b"]), [100]),
        ((None, None, "facility_code", "contains", ["b"]), [100, 200]),
        ((None, None, "facility_code", "contains", ["%"]), []),
        ((None, None, "code_id", "at_least", [str(2**40)]), [100]),
        ((None, None, "code_id", "is_not_null", []), [100]),
        ((None, None, "facility_id", "at_most", ["7"]), [100]),
        ((None, None, "has_existing", "in", ["0"]), [200]),
        (("lab", None, None, None, None), [200]),
        ((None, "billing ", None, None, None), [100]),
        (("lab", "Billing", None, None, None), []),
    ]
    rules = read_rules(
        create_rules_df(
            spark, *((rule_id, *rule) for rule_id, (rule, _) in enumerate(cases))
        )
    )
    interfaces = [Interface("pm", 1, "Billing", True), Interface("lab", 1, None, True)]
    rule_ids_col = get_matched_rule_ids(
        Scope(None, Settings(exclusion_rules=rules), interfaces)
    )
    matches = (
        create_parameter_table(spark, gaps, GAP_SCHEMA)
        .select("provider_id", rule_ids_col)
        .collect()
    )
    for rule_id, (rule, expected_provider_ids) in enumerate(cases):
        assert [
            provider_id for provider_id, rule_ids in matches if rule_id in rule_ids
        ] == expected_provider_ids, rule

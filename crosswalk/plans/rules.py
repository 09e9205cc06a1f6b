"""Site-specific gap exclusion rules, stored in a table and compiled into column expressions.

The table has one row per condition. A rule matches the gaps on its interfaces that meet all of its conditions:

    rule_id  family  interface_name  gap_column     test         values
    4        pm      Billing         code_id        is_null      []
    4        pm      Billing         facility_code  starts_with  [B]

A null family or name is a wildcard, and a rule whose only row has no column and no test matches every gap. String
comparisons ignore case and trailing spaces, and nulls match only ``is_null``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, sort_array, when
from pyspark.sql.types import ArrayType, DataType

from crosswalk.families import FAMILIES
from crosswalk.functions.logic import any_of, is_not_true
from crosswalk.functions.text import fold, fold_value
from crosswalk.plans.scope import GAP_SCHEMA, Scope
from crosswalk.records.interfaces import (
    is_in_family,
    is_on_interfaces,
    filter_interfaces_by_name,
)
from crosswalk.settings import Condition, Rule
from crosswalk.sources.schemas import ID, INT, TEXT, make_schema

RULE_SCHEMA = make_schema(
    rule_id=INT,
    family=TEXT,
    interface_name=TEXT,
    gap_column=TEXT,
    test=TEXT,
    values=ArrayType(TEXT),
)

# Rules are inlined into the query plan. A larger table is assumed to be the wrong input.
MAX_CONDITIONS = 2_000


class RuleError(ValueError):
    """Raised when a rule is invalid, before any data is written."""


class Comparison(NamedTuple):
    """A comparison operator: its supported column types, number of values (None for one or more), and predicate."""

    types: Sequence[DataType]
    takes: int | None
    holds: Callable[[Column, list[Any]], Column]


COMPARISONS = {
    "in": Comparison([TEXT, ID, INT], None, lambda column, values: column.isin(values)),
    "not_in": Comparison(
        [TEXT, ID, INT], None, lambda column, values: ~column.isin(values)
    ),
    "starts_with": Comparison(
        [TEXT], None, lambda column, values: any_of(map(column.startswith, values))
    ),
    "contains": Comparison(
        [TEXT], None, lambda column, values: any_of(map(column.contains, values))
    ),
    "at_least": Comparison([ID, INT], 1, lambda column, values: column >= values[0]),
    "at_most": Comparison([ID, INT], 1, lambda column, values: column <= values[0]),
    "is_null": Comparison([TEXT, ID, INT], 0, lambda column, _: column.isNull()),
    "is_not_null": Comparison([TEXT, ID, INT], 0, lambda column, _: column.isNotNull()),
}


def read_rules(rule_table: DataFrame) -> tuple[Rule, ...]:
    """Parse a table with the ``RULE_SCHEMA`` columns into rules for ``Settings.exclusion_rules``, sorted by id.

    Raises:
        RuleError: If validation fails. The message lists every error found.
    """
    if missing_columns := [
        name for name in RULE_SCHEMA.names if name not in rule_table.columns
    ]:
        raise RuleError(f"The rule table lacks {', '.join(missing_columns)}")
    rows = rule_table.select(RULE_SCHEMA.names).limit(MAX_CONDITIONS + 1).collect()
    if len(rows) > MAX_CONDITIONS or any(row.rule_id is None for row in rows):
        raise RuleError(
            f"A rule table has at most {MAX_CONDITIONS} rows, each with a rule_id"
        )

    conditions_by_rule = defaultdict(list)
    for *rule_key, column, operator, values in rows:
        conditions_by_rule[tuple(rule_key)] += (
            [Condition(column, operator, tuple(values or ()))]
            if column or operator or values
            else []
        )
    rules = sorted(
        (
            Rule(*rule_key, tuple(conditions))
            for rule_key, conditions in conditions_by_rule.items()
        ),
        key=lambda rule: rule.rule_id,
    )
    validate_rules(rules)
    return tuple(rules)


def validate_rules(rules: Sequence[Rule]) -> None:
    """Raise a ``RuleError`` listing all validation errors if any rule is invalid."""
    errors, seen_ids = [], set()
    for rule in rules:
        rule_errors = [_get_condition_error(condition) for condition in rule.conditions]
        if rule.family not in (None, *(family.name for family in FAMILIES)):
            rule_errors.append(f"unknown family {rule.family!r}")
        if rule.rule_id in seen_ids:
            rule_errors.append("its rows name different interfaces")
        seen_ids.add(rule.rule_id)
        errors += [f"rule {rule.rule_id}: {error}" for error in rule_errors if error]
    if errors:
        raise RuleError("; ".join(errors))


def is_excluded(scope: Scope) -> Column:
    """Return whether a gap matches any of the site's exclusion rules."""
    return any_of(_build_rule_predicates(scope).values())


def get_matched_rule_ids(scope: Scope) -> Column:
    """Return the ids of all exclusion rules that a gap matches, in ascending order."""
    matched_ids = (
        when(predicate, rule_id)
        for rule_id, predicate in _build_rule_predicates(scope).items()
    )
    return sort_array(array_compact(array(*matched_ids).cast("array<int>")))


def _build_rule_predicates(scope: Scope) -> dict[int, Column]:
    def build_predicate(rule: Rule) -> Column:
        families = [family for family in FAMILIES if rule.family in (None, family.name)]
        name = rule.interface_name
        matches_interface = any_of(
            (
                is_in_family(f)
                if name is None
                else is_on_interfaces(
                    filter_interfaces_by_name(scope.interfaces, f, name)
                )
            )
            for f in families
        )
        return matches_interface & ~any_of(
            is_not_true(_build_condition_predicate(condition))
            for condition in rule.conditions
        )

    validate_rules(scope.settings.rules)
    return {rule.rule_id: build_predicate(rule) for rule in scope.settings.rules}


def _build_condition_predicate(condition: Condition) -> Column:
    column, operator, values = condition
    normalize_column, normalize_value = (
        (fold, fold_value) if GAP_SCHEMA[column].dataType == TEXT else (col, int)
    )
    return COMPARISONS[operator].holds(
        normalize_column(column), list(map(normalize_value, values))
    )


def _get_condition_error(condition: Condition) -> str | None:
    column, operator, values = condition
    if column not in GAP_SCHEMA.names:
        return f"unknown column {column!r}"
    if operator not in COMPARISONS:
        return f"unknown test {operator!r}"
    data_type, (supported_types, arity, _) = (
        GAP_SCHEMA[column].dataType,
        COMPARISONS[operator],
    )
    if data_type not in supported_types:
        return f"{operator} does not suit {column}"
    if None in values or (not values if arity is None else len(values) != arity):
        return f"{operator} takes {'some' if arity is None else arity} non-null values, not {list(values)}"
    if data_type != TEXT and not all(
        re.fullmatch(r"-?[0-9]+", str(value)) and abs(int(value)) < 2**63
        for value in values
    ):
        return f"{column} is compared with whole numbers, not {list(values)}"
    return None

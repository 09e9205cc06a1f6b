"""Null-safe helpers for SQL's three-valued logic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def is_not_true(condition: Column) -> Column:
    """Return true where the condition is false or null. Filtering on plain negation would drop the null rows."""
    return ~condition.eqNullSafe(True)


def as_flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def any_of(conditions: Iterable[Column]) -> Column:
    """Check whether any condition is true; never null. Unlike chaining ``|``, this keeps the expression tree flat."""
    return coalesce(*(when(condition, True) for condition in conditions), lit(False))


def first_match(
    cases: Mapping[str, Column], otherwise: Column | str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none matches."""
    (label, condition), *rest = cases.items()
    case_expr = when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)

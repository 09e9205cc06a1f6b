"""NOT NULL and maximum length constraints, which databases enforce but Parquet does not."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, count_if, lit, struct, when

from crosswalk.functions.logic import first_match
from crosswalk.functions.text import width


@dataclass(frozen=True)
class Constraints:
    """A table's non-nullable columns and the maximum character lengths of its string columns."""

    required: Sequence[str]
    max_widths: Mapping[str, int]

    def are_broken(self) -> Column:
        """Return whether the row violates any constraint. The result is never null."""
        return first_match(
            {name: is_violated for name, is_violated, _ in self._rules()}
        ).isNotNull()

    def violations(self) -> Column:
        """Return an array with one ``(violation, value_length)`` struct per constraint that the row violates."""
        violation_structs = [
            when(
                is_violated,
                struct(lit(name).alias("violation"), length.alias("value_length")),
            )
            for name, is_violated, length in self._rules()
        ]
        return array_compact(array(*violation_structs))

    def counts(self) -> list[Column]:
        """Return one aggregate per constraint that counts violating rows, aliased to the constraint name."""
        return [
            count_if(is_violated).alias(name) for name, is_violated, _ in self._rules()
        ]

    def _rules(self) -> list[tuple[str, Column, Column]]:
        null_length = lit(None).cast("int")
        return [
            *(
                (f"{name}_null", col(name).isNull(), null_length)
                for name in self.required
            ),
            *(
                (f"{name}_too_long", width(name) > max_width, width(name))
                for name, max_width in self.max_widths.items()
            ),
        ]

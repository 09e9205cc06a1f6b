"""Read and filter the external interfaces.

The two interface tables are configuration: a site has a few dozen rows regardless of its data volume. A job
collects them once and inlines them as literals, so that filters are pushed down to the large table scans.
A list too large to inline stays a DataFrame and is joined instead, with the same result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from crosswalk.families import FAMILIES, LAB, PM, Family
from crosswalk.functions.text import fold_value, is_one_of
from crosswalk.operators.joins import MAX_INLINE_IDS
from crosswalk.operators.literals import cross_join_parameters
from crosswalk.operators.mutations import union_all
from crosswalk.settings import Settings
from crosswalk.sources.schemas import ID, TEXT, make_schema
from crosswalk.sources.tables import Tables


class Interface(NamedTuple):
    """A row of an interface table."""

    family: str
    interface_id: int
    name: str | None
    is_live: bool

    @property
    def key(self) -> tuple[str, int]:
        """The composite key, unique across both families."""
        return self.family, self.interface_id


# Either a small collected list, or a DataFrame of any size with the same fields.
Interfaces = Sequence[Interface] | DataFrame


def is_in_family(family: Family) -> Column:
    """Return whether a row belongs to the family."""
    return expr(f"family = '{family.name}'")


def get_value_by_family(values: Mapping[Family, Column]) -> Column:
    """Return the value mapped to a row's family, or null if there is none."""
    return coalesce(
        *(when(is_in_family(family), value) for family, value in values.items())
    )


def read_interface_rows(
    tables: Tables, families: Sequence[Family] = FAMILIES
) -> DataFrame:
    """Read the families' interfaces into a DataFrame with the fields of ``Interface``."""
    is_live = col("deleted").eqNullSafe(0).alias("is_live")
    return union_all(
        tables.read(family.interface_table).select(
            lit(family.name).alias("family"), "interface_id", "name", is_live
        )
        for family in families
    )


def read_automated_interface_rows(
    tables: Tables, settings: Settings, families: Sequence[Family] = FAMILIES
) -> DataFrame:
    """Read the live interfaces managed by the scheduled run, matched by name."""
    is_automated_lab = is_in_family(LAB) & col("name").ilike(settings.lab_name_pattern)
    is_automated_pm = is_in_family(PM) & is_one_of("name", settings.pm_name)
    return read_interface_rows(tables, families).filter(
        col("is_live") & (is_automated_lab | is_automated_pm)
    )


def get_all_interfaces(
    tables: Tables, families: Sequence[Family] = FAMILIES
) -> Interfaces:
    """Return all interfaces, including deleted ones."""
    return _collect_if_small(read_interface_rows(tables, families))


def get_live_interfaces(
    tables: Tables, families: Sequence[Family] = FAMILIES
) -> Interfaces:
    """Return the interfaces that are not deleted."""
    return _collect_if_small(read_interface_rows(tables, families).filter("is_live"))


def get_automated_interfaces(
    tables: Tables, settings: Settings, families: Sequence[Family] = FAMILIES
) -> Interfaces:
    """Return the interfaces managed by the scheduled run."""
    return _collect_if_small(read_automated_interface_rows(tables, settings, families))


def _collect_if_small(df: DataFrame) -> Interfaces:
    rows = df.orderBy("family", "interface_id").limit(MAX_INLINE_IDS + 1).collect()
    return df if len(rows) > MAX_INLINE_IDS else [Interface(*row) for row in rows]


def sort_for_planning(interfaces: Interfaces) -> list[Interface]:
    """Return the interfaces in planning request order: labs first, then PM, each by ascending id."""
    rows = interfaces.collect() if isinstance(interfaces, DataFrame) else interfaces
    return sorted(
        (Interface(*row) for row in rows),
        key=lambda interface: (interface.family == PM.name, interface.interface_id),
    )


def filter_interfaces_by_name(
    interfaces: Interfaces, family: Family, name: str
) -> Interfaces:
    """Return the interfaces with the given family and name."""
    if isinstance(interfaces, DataFrame):
        return interfaces.filter(is_in_family(family) & is_one_of("name", name))
    candidates = (
        interface
        for interface in interfaces
        if interface.family == family.name and interface.name is not None
    )
    return [
        interface
        for interface in candidates
        if fold_value(interface.name) == fold_value(name)
    ]


def get_interface_families(interfaces: Interfaces) -> Sequence[Family]:
    """Return the families whose tables must be read for these interfaces, or both if the input is empty."""
    rows = (
        interfaces.select("family").distinct().collect()
        if isinstance(interfaces, DataFrame)
        else interfaces
    )
    family_names = {row.family for row in rows}
    return [family for family in FAMILIES if family.name in family_names] or FAMILIES


def is_on_interfaces(interfaces: Interfaces) -> Column:
    """Return whether a row's ``family`` and ``interface_id`` match one of the interfaces."""

    def get_ids(family: Family) -> DataFrame | list[int]:
        if isinstance(interfaces, DataFrame):
            return interfaces.filter(is_in_family(family)).select("interface_id")
        return [
            interface.interface_id
            for interface in interfaces
            if interface.family == family.name
        ]

    return reduce(
        or_,
        (
            is_in_family(f) & col("interface_id").isin(get_ids(f))
            for f in get_interface_families(interfaces)
        ),
    )


def cross_join_interfaces(df: DataFrame, interfaces: Interfaces) -> DataFrame:
    """Cross join ``df`` with the interfaces, adding ``family`` and ``interface_id``."""
    if isinstance(interfaces, DataFrame):
        with_family_df = cross_join_parameters(
            df, ([family.name] for family in FAMILIES), make_schema(family=TEXT)
        )
        return with_family_df.join(
            interfaces.select("family", "interface_id"), "family"
        )
    return cross_join_parameters(
        df,
        (interface.key for interface in interfaces),
        make_schema(family=TEXT, interface_id=ID),
    )

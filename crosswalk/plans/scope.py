"""Determine which providers must be mapped on which interfaces, and whether their codes are correct.

A provider is in scope on an interface if it is eligible, has an appointment at its home facility in the
window, and that facility is ready for the interface. A gap is an in-scope pair whose code is missing or incorrect.

All interfaces of both families are handled in one query plan, so each table is scanned once. Providers are joined
to interfaces only through the facilities that use them, which avoids a cross join.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, trim
from pyspark.sql.types import StructField

from crosswalk.families import FAMILIES, LAB, MAPPING_KEY, Family
from crosswalk.functions.logic import as_flag
from crosswalk.functions.npi import is_placeholder
from crosswalk.functions.text import text_equals
from crosswalk.operators.constraints import Constraints
from crosswalk.operators.joins import join_skewed
from crosswalk.operators.semi_joins import KeyFilter
from crosswalk.records.appointments import WORKPLACE_KEY, workplaces
from crosswalk.records.codes import get_provider_codes
from crosswalk.records.facilities import get_ready_facilities
from crosswalk.records.interfaces import (
    Interfaces,
    get_automated_interfaces,
    get_interface_families,
    is_in_family,
    is_on_interfaces,
    get_live_interfaces,
)
from crosswalk.records.providers import get_eligible_providers
from crosswalk.settings import DateRange, Settings
from crosswalk.sources.schemas import ID, INT, TEXT, make_schema
from crosswalk.sources.tables import Tables

# Constraints a gap must satisfy to be loaded. Maximum widths are in characters.
GAP_CONSTRAINTS = Constraints(
    required=["specialty"], max_widths={"specialty": 60, "facility_code": 10}
)

GAP_SCHEMA = make_schema(
    family=TEXT,
    interface_id=ID,
    provider_id=ID,
    facility_id=ID,
    facility_code=TEXT,
    specialty=TEXT,
    new_code=TEXT,
    has_existing=INT,
    code_id=ID,
)

# Tables whose rows each belong to one provider or facility, mapped to the column holding that id.
ID_COLUMNS = {
    "providers": "provider_id",
    "users": "user_id",
    "group_members": "user_id",
    "facilities": "facility_id",
    "lab_facility_links": "facility_id",
    **{family.code_table: "item_id" for family in FAMILIES},
}


def new_code() -> Column:
    """Return a provider's expected code: the trimmed NPI."""
    return trim("npi")


@dataclass(frozen=True, kw_only=True)
class FilteredTables(Tables):
    """Tables filtered at scan time to the given provider and facility ``ids``, with possible false positives."""

    ids: KeyFilter

    def read(
        self,
        table: str,
        *extra_fields: StructField,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        df = super().read(table, *extra_fields, partitions=partitions)
        return self.ids.narrow(df, [ID_COLUMNS[table]]) if table in ID_COLUMNS else df


@dataclass(frozen=True)
class Scope:
    """The interfaces that a job processes, bound to a snapshot of the tables."""

    tables: Tables
    settings: Settings
    interfaces: Interfaces

    @classmethod
    def live(
        cls, tables: Tables, settings: Settings, families: Sequence[Family] = FAMILIES
    ) -> Scope:
        """Create a scope with all non-deleted interfaces in the given families."""
        return cls(tables, settings, get_live_interfaces(tables, families))

    @classmethod
    def automated(
        cls, tables: Tables, settings: Settings, families: Sequence[Family] = FAMILIES
    ) -> Scope:
        """Create a scope with the interfaces in the given families that the scheduled run manages."""
        return cls(
            tables, settings, get_automated_interfaces(tables, settings, families)
        )

    def around(self, staged_ids: DataFrame) -> Scope:
        """Return a scope for evaluating only providers and facilities with an id in any column of ``staged_ids``."""
        tables = self.tables
        id_filter = KeyFilter(staged_ids.select(explode(array(*staged_ids.columns))))
        return replace(
            self,
            tables=FilteredTables(
                tables.spark, tables.entries, tables.version, ids=id_filter
            ),
        )

    def workplaces(self, date_range: DateRange | None = None) -> DataFrame:
        """Return provider-facility pairs with an appointment in ``date_range`` (default: the planning window)."""
        return workplaces(
            self.tables.read("encounters"),
            self.settings,
            date_range or self.settings.window,
        )

    def working_providers(self, workplace_pairs: DataFrame | None = None) -> DataFrame:
        """Return eligible providers who work at their home facility, using ``workplace_pairs`` if given."""
        workplace_pairs = (
            self.workplaces() if workplace_pairs is None else workplace_pairs
        )
        # The pairs are distinct, so an inner join is safe. Spark would push a semi-join down between the joins on
        # provider id, adding a shuffle.
        return get_eligible_providers(self.tables, self.settings).join(
            workplace_pairs, WORKPLACE_KEY
        )

    def with_code_status(self, provider_interfaces: DataFrame) -> DataFrame:
        """Add the current code, ``has_existing`` and ``is_correct`` to provider-interface pairs.

        A code is correct if it equals a non-placeholder NPI. PM is stricter than Lab: the code must
        also equal the provider's HL7 id, and a row only counts as existing if it has an internal code.
        """
        return self._judged(
            provider_interfaces.join(self._codes(), MAPPING_KEY, "left")
        )

    def held_codes(self, providers: DataFrame) -> DataFrame:
        """Join providers to their current codes on the in-scope interfaces and add the code status."""
        return self._judged(providers.join(self._codes(), "provider_id"))

    def _codes(self) -> DataFrame:
        codes = get_provider_codes(self.tables, get_interface_families(self.interfaces))
        return codes.filter(is_on_interfaces(self.interfaces)).drop("versions")

    def _judged(self, providers_with_codes: DataFrame) -> DataFrame:
        has_existing = col("code_id").isNotNull() & (
            is_in_family(LAB) | col("internal_code").isNotNull()
        )
        is_correct = (
            text_equals("code", "npi")
            & ~is_placeholder(col("npi"), self.settings.placeholder_npi_prefixes)
            & (is_in_family(LAB) | text_equals("code", "hl7_id"))
        )
        return providers_with_codes.withColumns(
            {"has_existing": as_flag(has_existing), "is_correct": as_flag(is_correct)}
        )

    def mappings(self, providers: DataFrame) -> DataFrame:
        """Join providers to each interface that their ``facility_id`` is ready for and add the code status."""
        ready_facilities = get_ready_facilities(
            self.tables, self.settings, self.interfaces
        )
        return self.with_code_status(
            join_skewed(providers, ready_facilities, ["facility_id"])
        )

    def gaps(self, providers: DataFrame | None = None) -> DataFrame:
        """Return the incorrect ``mappings`` of ``providers`` (default: ``working_providers``), with ``new_code``."""
        providers = self.working_providers() if providers is None else providers
        return (
            self.mappings(providers)
            .filter(col("is_correct") == 0)
            .withColumn("new_code", new_code())
        )

    def gaps_at(self, workplace_pairs: DataFrame) -> DataFrame:
        """Return the gaps for staged, distinct ``workplace_pairs``. Join input size scales with the pair count."""
        filtered_scope = self.around(workplace_pairs)
        return filtered_scope.gaps(filtered_scope.working_providers(workplace_pairs))

"""Table and column mappings for the two interface families, practice management (PM) and Lab.

Jobs process both families together, using rows with a ``family`` column and common column names. A ``Family``
maps those names to the physical tables and columns.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# A code row's flag identifies the entity type that its item_id references. Provider and facility ids overlap.
PROVIDER_FLAG = "D"
FACILITY_FLAG = "F"

# Interface ids overlap between the families, so the family is part of every key.
INTERFACE_KEY = ["family", "interface_id"]

# A mapping is one provider on one interface. Output columns are ordered from coarse to fine. Join and grouping keys
# use the reverse order, because Spark sorts fastest when the leading key has high cardinality.
MAPPING_COLUMNS = ["family", "interface_id", "provider_id"]
MAPPING_KEY = ["provider_id", "interface_id", "family"]


@dataclass(frozen=True, eq=False)
class Family:
    """Storage layout of an interface family.

    Attributes:
        name: Value used in ``family`` columns.
        mapping_type: Identifier of the family in queue rows.
        interface_type: Identifier of the family in audit entries.
        interface_table: Name of the family's interface table.
        code_table: Name of the family's code table.
        code_columns: Mapping from common name to code table column, for the values that an action writes.
        queue_columns: Mapping from common name to queue column.
        blank_columns: Code table columns set to an empty string on insert.
    """

    name: str
    mapping_type: str
    interface_type: int
    interface_table: str
    code_table: str
    code_columns: Mapping[str, str]
    queue_columns: Mapping[str, str]
    blank_columns: tuple[str, ...]


PM = Family(
    name="pm",
    mapping_type="PmCodes",
    interface_type=1,
    interface_table="pm_interfaces",
    code_table="pm_codes",
    code_columns={"code": "external_code", "internal_code": "internal_code"},
    queue_columns={
        "interface_id": "pm_interface_id",
        "code_id": "pm_code_id",
        "code": "pm_external_code",
        "internal_code": "pm_internal_code",
        "flag": "pm_flag",
    },
    blank_columns=("category",),
)

LAB = Family(
    name="lab",
    mapping_type="LabCodes",
    interface_type=0,
    interface_table="lab_interfaces",
    code_table="lab_codes",
    code_columns={"code": "code"},
    queue_columns={
        "interface_id": "lab_interface_id",
        "code_id": "lab_code_id",
        "code": "lab_code",
        "flag": "lab_flag",
    },
    blank_columns=("category", "prev_code"),
)

# Scheduled runs plan the families in this order.
FAMILIES = (LAB, PM)

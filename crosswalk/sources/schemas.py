"""Declared schemas for the twelve tables of the records system.

All fields are nullable here. Null and length constraints are validated by the jobs that load a table, so they can
report the offending rows.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DATE = DateType()
ID = LongType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "providers": make_schema(
        provider_id=ID, facility_id=ID, npi=TEXT, hl7_id=TEXT, specialty=TEXT
    ),
    "users": make_schema(
        user_id=ID,
        user_name=TEXT,
        last_name=TEXT,
        first_name=TEXT,
        status=INT,
        user_type=INT,
        deleted=INT,
    ),
    "group_members": make_schema(user_id=ID, group_id=ID),
    "facilities": make_schema(
        facility_id=ID, name=TEXT, code=TEXT, pos=INT, hl7_id=TEXT, deleted=INT
    ),
    "encounters": make_schema(
        encounter_id=ID,
        provider_id=ID,
        facility_id=ID,
        enc_ts=TIME,
        enc_type=INT,
        status=TEXT,
        deleted=INT,
    ),
    "pm_interfaces": make_schema(interface_id=ID, name=TEXT, deleted=INT),
    "lab_interfaces": make_schema(interface_id=ID, name=TEXT, deleted=INT),
    "lab_facility_links": make_schema(interface_id=ID, facility_id=ID),
    "pm_codes": make_schema(
        code_id=ID,
        interface_id=ID,
        item_id=ID,
        internal_code=TEXT,
        external_code=TEXT,
        flag=TEXT,
        category=TEXT,
    ),
    "lab_codes": make_schema(
        code_id=ID,
        interface_id=ID,
        item_id=ID,
        code=TEXT,
        flag=TEXT,
        category=TEXT,
        prev_code=TEXT,
        abn_price=TEXT,
    ),
    "mapping_queue": make_schema(
        queue_id=ID,
        mapping_type=TEXT,
        action_type=TEXT,
        provider_id=ID,
        facility_id=ID,
        pm_interface_id=ID,
        pm_code_id=ID,
        pm_internal_code=TEXT,
        pm_external_code=TEXT,
        pm_flag=TEXT,
        lab_interface_id=ID,
        lab_code_id=ID,
        lab_code=TEXT,
        lab_flag=TEXT,
        provider_hl7_id=TEXT,
        facility_hl7_id=TEXT,
        is_implemented=INT,
        last_encounter_at=TIME,
        created_at=TIME,
        modified_at=TIME,
    ),
    "audit_log": make_schema(
        interface_id=ID,
        interface_type=INT,
        user_id=ID,
        updated_at=TIME,
        flag=TEXT,
        value=TEXT,
        key_field=ID,
    ),
}

# Master tables: the first column is the primary key, and rows are updated in place.
KEYED_TABLES = ("providers", "users", "facilities", "pm_codes", "lab_codes")

# Extra columns that an apply run stores alongside the declared ones: the id of the queue row that caused each
# write and, for inserts, the id assigned to the new code row.
LINEAGE_FIELD = StructField("source_queue_id", ID)
INSERTED_CODE_FIELD = StructField("new_code_id", ID)


def with_lineage(schema: StructType) -> StructType:
    """Return the schema with the lineage column appended."""
    return StructType([*schema.fields, LINEAGE_FIELD])


def find_schema_errors(table: str, actual_schema: StructType) -> list[str]:
    """Return missing columns and type mismatches against the table's declared schema. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table]:
        if field.name not in actual_types:
            errors.append(f"{table}.{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{table}.{field.name} is {actual}, not {expected}")
    return errors

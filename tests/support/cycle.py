"""Support for running one plan-and-apply cycle by executing each step's SQL in sequence."""

# Maps each table corrected by an apply run to the SQL file that computes its updated contents.
CORRECTION_SQL_BY_TABLE = {
    "providers": "sync_provider_hl7",
    "pm_codes": "upsert_pm_codes",
    "lab_codes": "upsert_lab_codes",
    "audit_log": "append_audit_entries",
}
WRITTEN_TABLES = ["mapping_queue", *CORRECTION_SQL_BY_TABLE]

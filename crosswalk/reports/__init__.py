"""Read-only reports on coverage, data quality, the work queue and the audit trail."""

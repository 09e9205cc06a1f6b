"""Apply pending queue entries to the providers, the code tables and the audit log."""

-- Each applied queue entry with each distinct time at which it was logged.
-- uses: nearby_audit_entries
SELECT DISTINCT queue_id, updated_at AS audited_at, family, interface_id, provider_id FROM nearby_audit_entries

-- Applied queue entries that no audit entry confirms.
-- uses: applied_entries, nearby_audit_entries
SELECT queue_id, family, interface_id, provider_id, local_time,
       CASE WHEN modified_at IS NULL THEN 'no_time'
            WHEN queue_id NOT IN (SELECT queue_id FROM nearby_audit_entries) THEN 'no_entry'
            ELSE 'other_value' END AS reason
FROM applied_entries
WHERE queue_id NOT IN (SELECT queue_id FROM nearby_audit_entries WHERE confirms)

-- Pending entries whose code is already in force, and whether that was logged after they were queued.
-- uses: queue_entries, provider_codes, audit_entries
SELECT queue_id, family, interface_id, provider_id, c.code_id,
       CAST(EXISTS (
           SELECT 1 FROM audit_entries a
           WHERE a.family = q.family AND a.interface_id = q.interface_id AND key_field = q.provider_id
             AND value = logged_value AND updated_at >= timezone('America/Chicago', timezone('UTC', created_at))
       ) AS INTEGER) AS was_audited
FROM queue_entries q
JOIN provider_codes c USING (family, interface_id, provider_id, code)
WHERE is_implemented = 0 AND (q.code_id IS NULL OR q.code_id = c.code_id)

-- The audit log with one more entry per pending entry.
-- uses: pending_actions, queue_entries
SELECT *, CAST(NULL AS BIGINT) AS source_queue_id FROM audit_log
UNION ALL
SELECT p.interface_id, if(p.family = 'pm', 1, 0), audit_user_id, TIMESTAMP '2024-03-31 12:00:00', p.flag,
       logged_value, p.provider_id, queue_id
FROM pending_actions p
JOIN queue_entries USING (queue_id)

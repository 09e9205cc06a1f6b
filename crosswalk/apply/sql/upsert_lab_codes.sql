-- The lab codes after the pending entries.
-- uses: pending_inserts, pending_updates
SELECT c.* REPLACE (if(queue_id IS NULL, c.code, u.code) AS code),
       c.code_id AS old_code_id, queue_id AS source_queue_id
FROM lab_codes c
LEFT JOIN pending_updates u ON family = 'lab' AND u.code_id = c.code_id
UNION ALL
SELECT new_code_id, interface_id, provider_id, code, flag, '', '', NULL, NULL, queue_id
FROM pending_inserts
WHERE family = 'lab'

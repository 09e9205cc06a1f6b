-- The PM codes after the pending entries.
-- uses: pending_inserts, pending_updates
SELECT c.* REPLACE (
           if(queue_id IS NULL, c.internal_code, u.internal_code) AS internal_code,
           if(queue_id IS NULL, external_code, code) AS external_code
       ),
       c.code_id AS old_code_id, queue_id AS source_queue_id
FROM pm_codes c
LEFT JOIN pending_updates u ON family = 'pm' AND u.code_id = c.code_id
UNION ALL
SELECT new_code_id, interface_id, provider_id, internal_code, code, flag, '', NULL, queue_id
FROM pending_inserts
WHERE family = 'pm'

-- The queue after the pending Lab entries have been applied.
-- uses: pending_actions, pending_inserts
SELECT q.* REPLACE (
           coalesce(new_code_id, lab_code_id) AS lab_code_id,
           if(p.queue_id IS NULL, is_implemented, 1) AS is_implemented,
           if(p.queue_id IS NULL, modified_at, TIMESTAMP '2024-03-31 17:00:00') AS modified_at
       ),
       q.lab_code_id AS old_code_id
FROM mapping_queue q
LEFT JOIN pending_actions p ON p.queue_id = q.queue_id AND p.family = 'lab'
LEFT JOIN pending_inserts i ON i.queue_id = p.queue_id

-- The newest pending entry for each code row that one names.
-- uses: pending_actions
SELECT * FROM pending_actions
WHERE code_id IS NOT NULL
QUALIFY queue_id = max(queue_id) OVER (PARTITION BY family, code_id)

-- The pending entries that name no code row, each with the id that its new row gets.
-- uses: pending_actions, code_rows
SELECT *,
       (SELECT coalesce(max(c.code_id), 0) FROM code_rows c WHERE c.family = p.family)
           + row_number() OVER (PARTITION BY family ORDER BY queue_id) AS new_code_id
FROM pending_actions p
WHERE code_id IS NULL

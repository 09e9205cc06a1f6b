-- What a compaction does with each code row.
-- uses: code_rows, current_codes, pending_actions
SELECT r.family, r.code_id, c.code_id AS current_code_id,
       CASE WHEN c.code_id IS NULL THEN 'untouched'
            WHEN c.code_id = r.code_id THEN 'current'
            WHEN EXISTS (SELECT 1 FROM pending_actions p WHERE p.family = r.family AND p.code_id = r.code_id)
                THEN 'held'
            ELSE 'archived' END AS fate
FROM code_rows r
LEFT JOIN current_codes c
       ON c.family = r.family AND c.interface_id = r.interface_id AND c.flag = kind AND c.item_id = r.item_id

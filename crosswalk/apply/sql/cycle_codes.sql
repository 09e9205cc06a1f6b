-- The codes in force after one cycle. Inserted rows outrank all old ones, and each other by queue id.
-- uses: cycle_entries, code_rows
SELECT family, interface_id, kind, item_id, code, internal_code, count(*) OVER item AS versions
FROM (
    SELECT family, c.interface_id, kind, item_id, if(queue_id IS NULL, c.code, u.code) AS code,
           if(queue_id IS NULL, c.internal_code, u.internal_code) AS internal_code, 0 AS is_new, code_id AS age
    FROM code_rows c
    LEFT JOIN (
        SELECT * FROM cycle_entries QUALIFY queue_id = max(queue_id) OVER (PARTITION BY family, code_id)
    ) u USING (family, code_id)
    UNION ALL
    SELECT family, interface_id, upper(rtrim(flag, ' ')), provider_id, code, internal_code, 1, queue_id
    FROM cycle_entries
    WHERE code_id IS NULL
)
WINDOW item AS (PARTITION BY family, interface_id, kind, item_id)
QUALIFY row_number() OVER (item ORDER BY is_new DESC, age DESC) = 1

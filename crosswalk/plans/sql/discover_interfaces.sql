-- The requests of the scheduled run.
-- uses: live_interfaces
SELECT family, interface_id, name,
       CAST(row_number() OVER (PARTITION BY family ORDER BY interface_id) AS INTEGER) AS ordinal,
       1 AS match_method, DATE '2024-02-29' AS start_date, DATE '2024-04-30' AS end_date
FROM live_interfaces
WHERE (family = 'lab' AND lower(name) LIKE 'r%demo_og%')
   OR (family = 'pm' AND lower(rtrim(name, ' ')) = 'adtfeed')

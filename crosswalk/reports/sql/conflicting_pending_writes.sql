-- What several pending entries would write, and the value that prevails.
-- uses: pending_actions
SELECT kind, max(queue_id) AS last_queue_id, family, min(queue_id) AS first_queue_id, count(*) AS writes,
       count(DISTINCT lower(rtrim(value, ' '))) + max(if(value IS NULL, 1, 0)) AS distinct_values,
       last(value ORDER BY queue_id) AS winning_value
FROM (
    SELECT 'hl7' AS kind, family, [provider_id] AS place, queue_id, provider_hl7_id AS value
    FROM pending_actions WHERE family = 'pm' AND provider_id IS NOT NULL
    UNION ALL
    SELECT 'update', family, [code_id], queue_id, code FROM pending_actions WHERE code_id IS NOT NULL
    UNION ALL
    SELECT 'insert', family, [interface_id, provider_id], queue_id, code
    FROM pending_actions WHERE code_id IS NULL AND interface_id IS NOT NULL AND provider_id IS NOT NULL
)
GROUP BY kind, family, place
HAVING count(*) > 1

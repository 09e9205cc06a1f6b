-- Mappings whose code in force is not the one that the queue last applied.
-- uses: applied_entries, provider_codes
SELECT family, interface_id, provider_id, queue_id, modified_at AS applied_at, q.code AS applied_code,
       c.code_id AS current_code_id, c.code AS current_code,
       CASE WHEN c.code_id IS NULL THEN 'removed' WHEN c.code_id = q.code_id THEN 'edited' ELSE 'replaced' END
           AS drift
FROM (
    SELECT * FROM applied_entries
    WHERE interface_id IS NOT NULL AND provider_id IS NOT NULL
    QUALIFY queue_id = max(queue_id) OVER (PARTITION BY family, interface_id, provider_id)
) q
LEFT JOIN provider_codes c USING (family, interface_id, provider_id)
WHERE c.code_id IS NULL OR lower(rtrim(q.code, ' ')) IS DISTINCT FROM lower(rtrim(c.code, ' '))

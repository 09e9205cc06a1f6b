-- The providers after one cycle.
-- uses: cycle_entries
SELECT p.* REPLACE (if(queue_id IS NULL, hl7_id, provider_hl7_id) AS hl7_id)
FROM providers p
LEFT JOIN (
    SELECT * FROM cycle_entries
    WHERE family = 'pm'
    QUALIFY queue_id = max(queue_id) OVER (PARTITION BY provider_id)
) USING (provider_id)

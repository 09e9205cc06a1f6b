-- The providers with the HL7 id of their newest pending PM entry.
-- uses: pending_actions
SELECT p.* REPLACE (if(queue_id IS NULL, hl7_id, provider_hl7_id) AS hl7_id), queue_id AS source_queue_id
FROM providers p
LEFT JOIN (
    SELECT * FROM pending_actions
    WHERE family = 'pm'
    QUALIFY queue_id = max(queue_id) OVER (PARTITION BY provider_id)
) USING (provider_id)

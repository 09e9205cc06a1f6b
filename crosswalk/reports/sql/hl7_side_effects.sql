-- Correct PM mappings whose provider would get another HL7 id from the pending queue.
-- uses: pm_provider_status, sync_provider_hl7
SELECT interface_id, provider_id, code_id, today.hl7_id, synced.hl7_id AS next_hl7_id, source_queue_id AS queue_id
FROM pm_provider_status today
JOIN sync_provider_hl7 synced USING (provider_id)
WHERE is_correct = 1 AND lower(rtrim(synced.hl7_id, ' ')) IS DISTINCT FROM lower(rtrim(today.hl7_id, ' '))

-- Booked visits that are neither deleted nor cancelled, each once.
SELECT DISTINCT encounter_id, provider_id, facility_id, enc_ts
FROM encounters
WHERE enc_type = 1 AND deleted = 0 AND lower(rtrim(status, ' ')) <> 'canc'

-- The bookings that predict_cancellation scores, and whether each was cancelled.
SELECT DISTINCT encounter_id, provider_id, facility_id, if(lower(rtrim(status, ' ')) = 'canc', 1, 0) AS cancelled
FROM encounters
WHERE enc_type = 1 AND deleted = 0 AND status IS NOT NULL AND enc_ts >= TIMESTAMP '2024-03-01'

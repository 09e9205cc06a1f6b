-- Who works where in the planning window.
-- uses: appointments
SELECT provider_id, facility_id, CAST(min(enc_ts) AS DATE) AS first_appt, count(*) AS appointments
FROM appointments
WHERE CAST(enc_ts AS DATE) BETWEEN DATE '2024-02-29' AND DATE '2024-04-30'
  AND provider_id IS NOT NULL AND facility_id IS NOT NULL
GROUP BY provider_id, facility_id

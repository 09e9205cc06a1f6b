-- Upcoming appointments whose provider has a gap at that facility.
-- uses: appointments, mapping_gaps
SELECT encounter_id, provider_id, facility_id, enc_ts,
       count(*) FILTER (family = 'pm') AS pm_gaps,
       count(*) FILTER (family = 'lab') AS lab_gaps,
       row_number() OVER (PARTITION BY facility_id ORDER BY enc_ts, encounter_id) AS worklist_rank
FROM appointments
JOIN mapping_gaps USING (provider_id, facility_id)
WHERE enc_ts >= TIMESTAMP '2024-03-31 12:00:00' AND enc_ts < TIMESTAMP '2024-05-01'
GROUP BY encounter_id, provider_id, facility_id, enc_ts

-- Past appointments by whether the lab code that was logged at their time was right.
-- uses: appointments, live_interfaces, mapping_history
SELECT i.interface_id, a.facility_id, CAST(date_trunc('month', enc_ts) AS DATE) AS appt_month,
       count(*) AS appointments,
       count(*) FILTER (valid_from IS NULL) AS not_logged,
       count(*) FILTER (lower(rtrim(value, ' ')) = lower(rtrim(npi, ' '))) AS right_code,
       count(valid_from) FILTER ((lower(rtrim(value, ' ')) = lower(rtrim(npi, ' '))) IS NOT TRUE) AS wrong_code
FROM appointments a
JOIN (SELECT DISTINCT * FROM lab_facility_links) USING (facility_id)
JOIN live_interfaces i USING (interface_id)
JOIN providers USING (provider_id)
LEFT JOIN mapping_history h
       ON h.family = i.family AND h.interface_id = i.interface_id AND h.provider_id = a.provider_id
      AND valid_from <= enc_ts AND enc_ts < coalesce(valid_to, TIMESTAMP 'infinity')
WHERE i.family = 'lab' AND enc_ts < TIMESTAMP '2024-03-31 12:00:00'
GROUP BY i.interface_id, a.facility_id, appt_month

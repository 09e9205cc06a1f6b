-- Incorrect codes of providers who work at a ready facility other than their home.
-- uses: provider_status, encounter_activity, ready_facilities, mapping_gaps
SELECT family, interface_id, provider_id, a.facility_id, s.facility_id AS home_facility_id, first_appt,
       appointments, CAST(new_code IS NOT NULL AS INTEGER) AS also_home_gap
FROM encounter_activity a
JOIN ready_facilities USING (facility_id)
JOIN provider_status s USING (family, interface_id, provider_id)
LEFT JOIN mapping_gaps USING (family, interface_id, provider_id)
WHERE is_correct = 0 AND a.facility_id <> s.facility_id

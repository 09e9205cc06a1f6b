-- Eligible providers whose busiest active office is not their home.
-- uses: eligible_providers, encounter_activity, active_facilities
SELECT provider_id, p.facility_id AS home_facility_id, a.facility_id AS busiest_facility_id,
       appointments AS busiest_appointments,
       CAST(sum(if(a.facility_id = p.facility_id, appointments, 0)) OVER own AS BIGINT) AS home_appointments,
       CAST(sum(appointments) OVER own AS BIGINT) AS total_appointments
FROM encounter_activity a
JOIN active_facilities USING (facility_id)
JOIN eligible_providers p USING (provider_id)
WINDOW own AS (PARTITION BY provider_id)
QUALIFY row_number() OVER (own ORDER BY appointments DESC, a.facility_id = p.facility_id DESC, a.facility_id) = 1
    AND a.facility_id <> p.facility_id

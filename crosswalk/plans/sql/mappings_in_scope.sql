-- Providers on the interfaces that their home is ready for, if they have an appointment there in the window.
-- uses: provider_status, ready_facilities, encounter_activity
SELECT *
FROM provider_status
JOIN ready_facilities USING (family, interface_id, facility_id)
JOIN encounter_activity USING (provider_id, facility_id)

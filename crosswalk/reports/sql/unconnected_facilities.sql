-- Active offices with working providers and without any live PM interface, or without any live lab.
-- uses: active_facilities, eligible_providers, encounter_activity, pm_facility_status, lab_facility_status
WITH staffed AS (
    SELECT facility_id, name, facility_code, count(*) AS working_providers
    FROM eligible_providers
    JOIN encounter_activity USING (provider_id, facility_id)
    JOIN active_facilities USING (facility_id)
    GROUP BY ALL
)
SELECT 'pm' AS family, * FROM staffed WHERE facility_id NOT IN (SELECT facility_id FROM pm_facility_status)
UNION ALL
SELECT 'lab', * FROM staffed WHERE facility_id NOT IN (SELECT facility_id FROM lab_facility_status WHERE is_ready = 1)

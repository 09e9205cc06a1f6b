-- Wrongly set up facilities, ranked by the appointments that they keep from being fixed.
-- uses: pm_facility_status, pm_provider_status, encounter_activity, current_codes
SELECT *, row_number() OVER (PARTITION BY interface_id ORDER BY blocked_appointments DESC, facility_id) AS fix_rank
FROM (
    SELECT s.interface_id, s.facility_id,
           CASE WHEN lower(rtrim(f.code, ' ')) = lower(rtrim(f.hl7_id, ' ')) THEN 'external_code'
                WHEN lower(rtrim(f.code, ' ')) = lower(rtrim(c.external_code, ' ')) THEN 'hl7_id'
                ELSE 'both' END AS cause,
           count(provider_id) AS blocked_providers,
           CAST(coalesce(sum(appointments), 0) AS BIGINT) AS blocked_appointments
    FROM pm_facility_status s
    LEFT JOIN (
        SELECT interface_id, facility_id, provider_id, appointments
        FROM pm_provider_status JOIN encounter_activity USING (provider_id, facility_id)
        WHERE is_correct = 0
    ) USING (interface_id, facility_id)
    JOIN facilities f USING (facility_id)
    JOIN pm_codes c USING (code_id)
    WHERE is_ready = 0
    GROUP BY ALL
)

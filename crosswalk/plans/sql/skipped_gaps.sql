-- The gaps that get no action.
-- uses: mapping_gaps, live_interfaces
SELECT family, interface_id, provider_id, facility_id, specialty, code_id,
       CASE WHEN lower(rtrim(name, ' ')) = 'adtfeed' AND lower(rtrim(specialty, ' ')) IN (
                -- Specialties that are not given a code on the admissions feed.
                'dietician', 'emergency medicine', 'hospitalist', 'pharm d', 'radiology',
                'social worker - clinical'
            ) THEN 'excluded_specialty'
            WHEN has_existing = 0 AND code_id IS NOT NULL THEN 'null_internal_code' END AS reason
FROM mapping_gaps
JOIN live_interfaces USING (family, interface_id)
WHERE family = 'pm' AND reason IS NOT NULL

-- The gaps of the automated interfaces after one cycle, and why each is there.
-- uses: cycle_gaps, discover_interfaces, mapping_gaps
SELECT family, interface_id, provider_id, CAST(new_code IS NOT NULL AS INTEGER) AS was_gap, code AS current_code,
       CASE WHEN family = 'pm' AND lower(rtrim(g.specialty, ' ')) IN (
                -- Specialties that are not given a code on the admissions feed.
                'dietician', 'emergency medicine', 'hospitalist', 'pharm d', 'radiology',
                'social worker - clinical'
            ) THEN 'excluded_specialty'
            WHEN family = 'pm' AND versions > 0 AND internal_code IS NULL THEN 'null_internal_code'
            WHEN left(npi, 7) IN ('9999999', '0000000') THEN 'placeholder_npi'
            WHEN left(npi, 1) = ' ' THEN 'leading_space'
            ELSE 'other' END AS cause
FROM cycle_gaps g
JOIN discover_interfaces USING (family, interface_id)
LEFT JOIN mapping_gaps USING (family, interface_id, provider_id)

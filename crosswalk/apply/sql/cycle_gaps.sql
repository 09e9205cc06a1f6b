-- The gaps of the live interfaces after one cycle.
-- uses: cycle_codes, cycle_providers, live_interfaces, active_facilities, ready_facilities
-- uses: eligible_providers, encounter_activity
WITH ready_afterwards AS (
    SELECT family, interface_id, facility_id FROM ready_facilities WHERE family = 'lab'
    UNION ALL
    SELECT family, interface_id, facility_id
    FROM cycle_codes
    JOIN active_facilities ON facility_id = item_id
    WHERE family = 'pm' AND kind = 'F'
      AND lower(rtrim(facility_code, ' ')) = lower(rtrim(code, ' '))
      AND lower(rtrim(facility_code, ' ')) = lower(rtrim(hl7_id, ' '))
)
SELECT family, interface_id, provider_id, facility_id, p.specialty, npi, code, internal_code, versions
FROM cycle_providers p
SEMI JOIN eligible_providers USING (provider_id)
JOIN encounter_activity USING (provider_id, facility_id)
JOIN ready_afterwards USING (facility_id)
SEMI JOIN live_interfaces USING (family, interface_id)
LEFT JOIN (SELECT *, item_id AS provider_id FROM cycle_codes WHERE kind = 'D')
    USING (family, interface_id, provider_id)
WHERE (
    lower(rtrim(code, ' ')) = lower(rtrim(npi, ' ')) AND left(npi, 7) NOT IN ('9999999', '0000000')
    AND (family = 'lab' OR lower(rtrim(code, ' ')) = lower(rtrim(hl7_id, ' ')))
) IS NOT TRUE

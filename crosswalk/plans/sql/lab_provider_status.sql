-- Whether each eligible provider has a code on each live lab, and whether it is correct.
-- uses: eligible_providers, live_interfaces, provider_codes
SELECT interface_id, provider_id, facility_id, npi, specialty,
       CASE WHEN rtrim(p.hl7_id, ' ') <> '' THEN p.hl7_id END AS hl7_id,
       code_id, code,
       CAST(code_id IS NOT NULL AS INTEGER) AS has_existing,
       CASE WHEN lower(rtrim(code, ' ')) = lower(rtrim(npi, ' '))
             AND left(npi, 7) NOT IN ('9999999', '0000000') THEN 1 ELSE 0 END AS is_correct
FROM (SELECT * FROM eligible_providers, live_interfaces WHERE family = 'lab') p
LEFT JOIN provider_codes USING (family, interface_id, provider_id)

-- The mappings in scope whose code is missing or wrong.
-- uses: mappings_in_scope
SELECT family, interface_id, provider_id, facility_id, facility_code, specialty, trim(npi, ' ') AS new_code,
       has_existing, code_id
FROM mappings_in_scope
WHERE is_correct = 0

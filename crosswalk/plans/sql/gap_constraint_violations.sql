-- One row per gap and constraint that it breaks.
-- uses: mapping_gaps
SELECT family, interface_id, provider_id, 'specialty_null' AS violation, facility_id,
       CAST(NULL AS INTEGER) AS value_length
FROM mapping_gaps
WHERE specialty IS NULL
UNION ALL
SELECT family, interface_id, provider_id, 'specialty_too_long', facility_id,
       CAST(length(rtrim(specialty, ' ')) AS INTEGER)
FROM mapping_gaps
WHERE length(rtrim(specialty, ' ')) > 60
UNION ALL
SELECT family, interface_id, provider_id, 'facility_code_too_long', facility_id,
       CAST(length(rtrim(facility_code, ' ')) AS INTEGER)
FROM mapping_gaps
WHERE length(rtrim(facility_code, ' ')) > 10

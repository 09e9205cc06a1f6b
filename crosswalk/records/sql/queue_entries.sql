-- Queue rows of a known family, with that family's values under common names and the value that is logged.
SELECT *, 'pm' AS family, pm_interface_id AS interface_id, pm_code_id AS code_id, pm_external_code AS code,
       pm_internal_code AS internal_code, pm_flag AS flag,
       coalesce(pm_external_code, '') || ':' || coalesce(provider_hl7_id, '') AS logged_value
FROM mapping_queue
WHERE lower(rtrim(mapping_type, ' ')) = 'pmcodes'
UNION ALL
SELECT *, 'lab', lab_interface_id, lab_code_id, lab_code, NULL, lab_flag, lab_code
FROM mapping_queue
WHERE lower(rtrim(mapping_type, ' ')) = 'labcodes'

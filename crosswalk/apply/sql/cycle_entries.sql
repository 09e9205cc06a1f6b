-- The entries that one cycle applies: all that are pending after the scheduled planning run.
-- uses: plan_all
SELECT queue_id, 'pm' AS family, pm_interface_id AS interface_id, provider_id, pm_code_id AS code_id,
       pm_external_code AS code, pm_internal_code AS internal_code, pm_flag AS flag, provider_hl7_id
FROM plan_all
WHERE is_implemented = 0 AND lower(rtrim(mapping_type, ' ')) = 'pmcodes'
UNION ALL
SELECT queue_id, 'lab', lab_interface_id, provider_id, lab_code_id, lab_code, NULL, lab_flag, NULL
FROM plan_all
WHERE is_implemented = 0 AND lower(rtrim(mapping_type, ' ')) = 'labcodes'

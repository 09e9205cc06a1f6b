-- The whole queue after each kind of planning run.
-- uses: planned_actions, pending_actions
SELECT q.* REPLACE (
           coalesce(a.action_type, q.action_type) AS action_type,
           coalesce(a.facility_id, q.facility_id) AS facility_id,
           coalesce(new_code, provider_hl7_id) AS provider_hl7_id,
           if(family = 'pm', code_id, pm_code_id) AS pm_code_id,
           if(family = 'pm', new_code, pm_internal_code) AS pm_internal_code,
           if(family = 'pm', new_code, pm_external_code) AS pm_external_code,
           if(family = 'lab', code_id, lab_code_id) AS lab_code_id,
           if(family = 'lab', new_code, lab_code) AS lab_code
       ),
       queue_id AS old_queue_id
FROM (SELECT *, unnest(['pm', 'lab', 'scheduled', 'continuous']) AS run FROM mapping_queue) q
LEFT JOIN planned_actions a
       ON a.run = q.run AND a.provider_id = if(is_implemented = 0, q.provider_id, NULL)
      AND family || 'codes' = lower(rtrim(mapping_type, ' '))
      AND interface_id = if(lower(rtrim(mapping_type, ' ')) = 'pmcodes', pm_interface_id, lab_interface_id)
UNION ALL BY NAME
SELECT run,
       (SELECT coalesce(max(queue_id), 0) FROM mapping_queue)
           + row_number() OVER (PARTITION BY run ORDER BY family, interface_id, provider_id) AS queue_id,
       if(family = 'pm', 'PmCodes', 'LabCodes') AS mapping_type, action_type, provider_id, facility_id,
       if(family = 'pm', interface_id, NULL) AS pm_interface_id,
       if(family = 'pm', code_id, NULL) AS pm_code_id,
       if(family = 'pm', new_code, NULL) AS pm_internal_code,
       if(family = 'pm', new_code, NULL) AS pm_external_code,
       if(family = 'pm', 'D', NULL) AS pm_flag,
       if(family = 'lab', interface_id, NULL) AS lab_interface_id,
       if(family = 'lab', code_id, NULL) AS lab_code_id,
       if(family = 'lab', new_code, NULL) AS lab_code,
       if(family = 'lab', 'D', NULL) AS lab_flag,
       new_code AS provider_hl7_id, 0 AS is_implemented, TIMESTAMP '2024-03-31 17:00:00' AS created_at
FROM planned_actions
ANTI JOIN pending_actions USING (family, interface_id, provider_id)

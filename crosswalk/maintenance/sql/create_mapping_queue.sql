-- The queue rows that meet the null and width constraints.
SELECT * FROM mapping_queue
WHERE queue_id IS NOT NULL AND is_implemented IS NOT NULL AND created_at IS NOT NULL
  AND (
      length(rtrim(mapping_type, ' ')) > 50 OR length(rtrim(action_type, ' ')) > 50
      OR length(rtrim(pm_internal_code, ' ')) > 120 OR length(rtrim(pm_external_code, ' ')) > 120
      OR length(rtrim(pm_flag, ' ')) > 5
      OR length(rtrim(lab_code, ' ')) > 60 OR length(rtrim(lab_flag, ' ')) > 5
      OR length(rtrim(provider_hl7_id, ' ')) > 30 OR length(rtrim(facility_hl7_id, ' ')) > 30
  ) IS NOT TRUE

-- The providers whose codes may be configured automatically.
SELECT provider_id, facility_id, last_name, first_name, npi, hl7_id, specialty
FROM providers
JOIN users ON user_id = provider_id
WHERE status = 0 AND user_type = 1 AND deleted = 0 AND lower(last_name) NOT LIKE 'zz%'
  AND facility_id <> 0 AND length(rtrim(npi, ' ')) = 10
  AND NOT EXISTS (SELECT 1 FROM group_members g WHERE g.user_id = provider_id AND group_id = 58)

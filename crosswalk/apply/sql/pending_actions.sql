-- The work of the next apply runs.
-- uses: queue_entries
SELECT queue_id, family, interface_id, provider_id, code_id, code, internal_code, flag,
       if(family = 'pm', provider_hl7_id, NULL) AS provider_hl7_id,
       (SELECT min(user_id) FROM users WHERE lower(rtrim(user_name, ' ')) = 'system_user' AND deleted = 0)
           AS audit_user_id
FROM queue_entries
WHERE is_implemented = 0

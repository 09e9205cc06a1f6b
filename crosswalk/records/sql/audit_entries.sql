-- Every audit entry with its family and whether the automation wrote it.
SELECT *, CASE interface_type WHEN 1 THEN 'pm' WHEN 0 THEN 'lab' END AS family,
       user_id IS NULL
           OR user_id IN (SELECT user_id FROM users WHERE lower(rtrim(user_name, ' ')) = 'system_user')
           AS is_automatic
FROM audit_log

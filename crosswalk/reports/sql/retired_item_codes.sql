-- Codes that live interfaces hold for items that are out of use.
-- uses: current_codes, live_interfaces, appointments
SELECT family, code_id, interface_id, flag, item_id,
       CASE WHEN p.provider_id IS NULL OR user_id IS NULL THEN 'unknown'
            WHEN deleted <> 0 THEN 'deleted'
            WHEN status <> 0 THEN 'inactive'
            WHEN lower(last_name) LIKE 'zz%' THEN 'renamed' END AS reason,
       (SELECT CAST(max(enc_ts) AS DATE) FROM appointments a WHERE a.provider_id = item_id) AS last_appt
FROM current_codes
JOIN live_interfaces USING (family, interface_id)
LEFT JOIN providers p ON p.provider_id = item_id
LEFT JOIN users ON user_id = item_id
WHERE flag = 'D' AND reason IS NOT NULL
UNION ALL
SELECT family, code_id, interface_id, flag, item_id,
       CASE WHEN f.facility_id IS NULL THEN 'unknown'
            WHEN deleted <> 0 THEN 'deleted'
            WHEN lower(f.code) LIKE 'zz%' THEN 'renamed' END AS reason,
       (SELECT CAST(max(enc_ts) AS DATE) FROM appointments a WHERE a.facility_id = item_id)
FROM current_codes
JOIN live_interfaces USING (family, interface_id)
LEFT JOIN facilities f ON f.facility_id = item_id
WHERE flag = 'F' AND reason IS NOT NULL

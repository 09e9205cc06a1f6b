-- Whether each active office with a code on a live PM interface is set up correctly there.
-- uses: active_facilities, current_codes, live_interfaces
SELECT interface_id, facility_id, f.name, facility_code,
       CASE WHEN rtrim(f.hl7_id, ' ') <> '' THEN f.hl7_id END AS hl7_id,
       CASE WHEN rtrim(code, ' ') <> '' THEN code END AS external_code,
       code_id,
       CASE WHEN lower(rtrim(facility_code, ' ')) = lower(rtrim(code, ' '))
             AND lower(rtrim(facility_code, ' ')) = lower(rtrim(f.hl7_id, ' ')) THEN 1 ELSE 0 END AS is_ready
FROM current_codes
JOIN live_interfaces USING (family, interface_id)
JOIN active_facilities f ON facility_id = item_id
WHERE family = 'pm' AND flag = 'F'

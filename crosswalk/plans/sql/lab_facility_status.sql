-- Whether each active office is linked to each live lab.
-- uses: active_facilities, live_interfaces
SELECT interface_id, facility_id, f.name, facility_code,
       CASE WHEN rtrim(f.hl7_id, ' ') <> '' THEN f.hl7_id END AS hl7_id,
       CAST(EXISTS (
           SELECT 1 FROM lab_facility_links l
           WHERE l.interface_id = i.interface_id AND l.facility_id = f.facility_id
       ) AS INTEGER) AS is_ready
FROM live_interfaces i, active_facilities f
WHERE family = 'lab'

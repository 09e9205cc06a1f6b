-- The offices that can use an interface, in both families.
-- uses: pm_facility_status, lab_facility_status
SELECT 'pm' AS family, interface_id, facility_id, facility_code FROM pm_facility_status WHERE is_ready = 1
UNION ALL
SELECT 'lab', interface_id, facility_id, facility_code FROM lab_facility_status WHERE is_ready = 1

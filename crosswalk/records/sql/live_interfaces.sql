-- The interfaces of both families that are not deleted.
SELECT 'pm' AS family, interface_id, name FROM pm_interfaces WHERE deleted = 0
UNION ALL
SELECT 'lab', interface_id, name FROM lab_interfaces WHERE deleted = 0

-- For each foreign key, the rows that are null or name an id that does not exist.
WITH foreign_keys(source_column, target) AS (VALUES
    ('providers.provider_id', 'users'), ('providers.facility_id', 'facilities'),
    ('group_members.user_id', 'users'),
    ('encounters.provider_id', 'providers'), ('encounters.facility_id', 'facilities'),
    ('lab_facility_links.interface_id', 'lab_interfaces'), ('lab_facility_links.facility_id', 'facilities'),
    ('pm_codes.interface_id', 'pm_interfaces'), ('pm_codes.item_id', NULL),
    ('lab_codes.interface_id', 'lab_interfaces'), ('lab_codes.item_id', NULL),
    ('mapping_queue.provider_id', 'providers'), ('mapping_queue.facility_id', 'facilities'),
    ('mapping_queue.pm_interface_id', 'pm_interfaces'), ('mapping_queue.pm_code_id', 'pm_codes'),
    ('mapping_queue.lab_interface_id', 'lab_interfaces'), ('mapping_queue.lab_code_id', 'lab_codes'),
    ('audit_log.user_id', 'users'), ('audit_log.key_field', NULL)
), used(source_column, id, flag) AS (
    SELECT 'pm_codes.item_id', item_id, flag FROM pm_codes
    UNION ALL SELECT 'lab_codes.item_id', item_id, flag FROM lab_codes
    UNION ALL SELECT 'audit_log.key_field', key_field, flag FROM audit_log
    UNION ALL SELECT 'providers.provider_id', provider_id, NULL FROM providers
    UNION ALL SELECT 'providers.facility_id', facility_id, NULL FROM providers
    UNION ALL SELECT 'group_members.user_id', user_id, NULL FROM group_members
    UNION ALL SELECT 'encounters.provider_id', provider_id, NULL FROM encounters
    UNION ALL SELECT 'encounters.facility_id', facility_id, NULL FROM encounters
    UNION ALL SELECT 'lab_facility_links.interface_id', interface_id, NULL FROM lab_facility_links
    UNION ALL SELECT 'lab_facility_links.facility_id', facility_id, NULL FROM lab_facility_links
    UNION ALL SELECT 'pm_codes.interface_id', interface_id, NULL FROM pm_codes
    UNION ALL SELECT 'lab_codes.interface_id', interface_id, NULL FROM lab_codes
    UNION ALL SELECT 'mapping_queue.provider_id', provider_id, NULL FROM mapping_queue
    UNION ALL SELECT 'mapping_queue.facility_id', facility_id, NULL FROM mapping_queue
    UNION ALL SELECT 'mapping_queue.pm_interface_id', pm_interface_id, NULL FROM mapping_queue
    UNION ALL SELECT 'mapping_queue.pm_code_id', pm_code_id, NULL FROM mapping_queue
    UNION ALL SELECT 'mapping_queue.lab_interface_id', lab_interface_id, NULL FROM mapping_queue
    UNION ALL SELECT 'mapping_queue.lab_code_id', lab_code_id, NULL FROM mapping_queue
    UNION ALL SELECT 'audit_log.user_id', user_id, NULL FROM audit_log
), existing(target, found) AS (
    SELECT 'users', user_id FROM users
    UNION ALL SELECT 'providers', provider_id FROM providers
    UNION ALL SELECT 'facilities', facility_id FROM facilities
    UNION ALL SELECT 'pm_interfaces', interface_id FROM pm_interfaces
    UNION ALL SELECT 'lab_interfaces', interface_id FROM lab_interfaces
    UNION ALL SELECT 'pm_codes', code_id FROM pm_codes
    UNION ALL SELECT 'lab_codes', code_id FROM lab_codes
), checked AS (
    SELECT source_column, id,
           coalesce(target, CASE lower(rtrim(flag, ' ')) WHEN 'd' THEN 'providers' WHEN 'f' THEN 'facilities' END)
               AS points_at
    FROM used JOIN foreign_keys USING (source_column)
    WHERE points_at IS NOT NULL
)
SELECT source_column, count(points_at) AS checked_rows, count(points_at) - count(id) AS null_rows,
       count(id) FILTER (found IS NULL) AS orphan_rows, count(DISTINCT id) FILTER (found IS NULL) AS orphan_ids
FROM foreign_keys
LEFT JOIN checked USING (source_column)
LEFT JOIN existing ON existing.target = points_at AND found = id
GROUP BY source_column

-- Automatic and manual audit entries per interface and hour.
-- uses: audit_entries
SELECT family, interface_id, date_trunc('hour', updated_at) AS hour_start, count(*) AS entries,
       count(*) FILTER (is_automatic) AS automatic_entries, count(*) FILTER (NOT is_automatic) AS manual_entries
FROM audit_entries
WHERE family IS NOT NULL AND interface_id IS NOT NULL AND updated_at IS NOT NULL
GROUP BY family, interface_id, hour_start

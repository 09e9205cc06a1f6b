-- Each applied queue entry with every audit entry of its mapping that is at most a minute away.
-- uses: applied_entries, provider_changes
SELECT queue_id, updated_at, family, interface_id, provider_id, value IS NOT DISTINCT FROM logged_value AS confirms
FROM applied_entries
JOIN provider_changes USING (family, interface_id, provider_id)
WHERE updated_at BETWEEN local_time - INTERVAL 60 SECOND AND local_time + INTERVAL 60 SECOND

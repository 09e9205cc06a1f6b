-- The days that unusual_edit_days scores, with their number of edits.
-- uses: audit_entries
SELECT user_id, CAST(updated_at AS DATE) AS edit_day, count(*) AS edits
FROM audit_entries
WHERE NOT is_automatic AND updated_at IS NOT NULL
GROUP BY user_id, edit_day

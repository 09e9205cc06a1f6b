-- Each user's runs of manual edits without a pause of more than 30 minutes.
-- uses: audit_entries
WITH pauses AS (
    SELECT *, updated_at > lag(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) + INTERVAL 30 MINUTE
                  AS follows_pause
    FROM audit_entries
    WHERE NOT is_automatic AND updated_at IS NOT NULL
), numbered AS (
    SELECT *, sum(if(follows_pause, 1, 0)) OVER (PARTITION BY user_id ORDER BY updated_at) AS session_no
    FROM pauses
)
SELECT user_id, min(updated_at) AS session_start, max(updated_at) AS session_end, count(*) AS edits,
       count(*) FILTER (interface_type = 1) AS pm_edits, count(*) FILTER (interface_type = 0) AS lab_edits
FROM numbered
GROUP BY user_id, session_no

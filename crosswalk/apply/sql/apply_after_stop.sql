-- The control totals that unbroken apply runs of both families leave.
-- uses: upsert_pm_codes, upsert_lab_codes, append_audit_entries, queue_entries
SELECT family, interface_id,
       count(*) FILTER (kind = 'code') AS code_rows,
       count(*) FILTER (kind = 'audit') AS audit_rows,
       count(*) FILTER (kind = 'done') AS done_rows,
       CAST(0 AS BIGINT) AS pending_rows
FROM (
    SELECT 'pm' AS family, interface_id, 'code' AS kind FROM upsert_pm_codes
    UNION ALL SELECT 'lab', interface_id, 'code' FROM upsert_lab_codes
    UNION ALL SELECT 'pm', interface_id, 'audit' FROM append_audit_entries WHERE interface_type = 1
    UNION ALL SELECT 'lab', interface_id, 'audit' FROM append_audit_entries WHERE interface_type = 0
    UNION ALL SELECT family, interface_id, 'done' FROM queue_entries WHERE is_implemented IN (0, 1)
)
WHERE interface_id IS NOT NULL
GROUP BY family, interface_id

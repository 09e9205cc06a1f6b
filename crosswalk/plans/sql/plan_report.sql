-- What each interface's loader would do over the planning window.
-- uses: gap_constraint_violations, mapping_actions, pending_actions
SELECT family, interface_id,
       CASE WHEN deleted IS DISTINCT FROM 0 THEN 'unknown_interface'
            WHEN count(*) FILTER (kind = 'broken') > 0 THEN 'constraint_violation'
            ELSE 'planned' END AS status,
       count(*) FILTER (kind = 'broken') AS broken_gaps,
       count(*) FILTER (kind = 'new') AS new_actions,
       count(*) FILTER (kind = 'queued') AS queued_actions
FROM (SELECT 'pm' AS family, * FROM pm_interfaces UNION ALL SELECT 'lab', * FROM lab_interfaces)
LEFT JOIN (
    SELECT DISTINCT family, interface_id, provider_id, 'broken' AS kind FROM gap_constraint_violations
    UNION ALL
    SELECT DISTINCT family, interface_id, provider_id, if(queue_id IS NULL, 'new', 'queued')
    FROM mapping_actions LEFT JOIN pending_actions USING (family, interface_id, provider_id)
) USING (family, interface_id)
GROUP BY family, interface_id, deleted

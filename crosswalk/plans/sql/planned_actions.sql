-- The actions that each kind of planning run queues: pm, lab, scheduled or continuous.
-- uses: mapping_actions, gap_constraint_violations, discover_interfaces
SELECT family AS run, * FROM mapping_actions ANTI JOIN gap_constraint_violations USING (family, interface_id)
UNION ALL
SELECT 'continuous', *
FROM mapping_actions ANTI JOIN gap_constraint_violations USING (family, interface_id, provider_id)
UNION ALL
SELECT 'scheduled', a.*
FROM mapping_actions a
JOIN discover_interfaces USING (family, interface_id)
WHERE NOT EXISTS (
    SELECT 1
    FROM gap_constraint_violations v
    JOIN discover_interfaces USING (family, interface_id)
    WHERE (v.family = 'lab' AND a.family = 'pm') OR (v.family = a.family AND v.interface_id <= a.interface_id)
)

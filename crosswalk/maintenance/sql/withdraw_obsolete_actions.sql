-- Pending entries of the automated interfaces that no gap calls for, or that a newer entry repeats.
-- uses: pending_actions, discover_interfaces, mapping_actions
SELECT queue_id, family, interface_id, provider_id, if(action_type IS NULL, 'not_needed', 'repeat') AS reason,
       if(action_type IS NULL, NULL, max(queue_id) OVER mapping) AS kept_queue_id
FROM pending_actions
JOIN discover_interfaces USING (family, interface_id)
LEFT JOIN mapping_actions USING (family, interface_id, provider_id)
WINDOW mapping AS (PARTITION BY family, interface_id, provider_id)
QUALIFY action_type IS NULL OR queue_id < max(queue_id) OVER mapping

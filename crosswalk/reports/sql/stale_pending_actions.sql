-- A verdict on each pending entry against today's tables.
-- uses: pending_actions, live_interfaces, eligible_providers, code_rows, provider_codes
SELECT queue_id, family, interface_id, provider_id, c.code_id AS current_code_id,
       CASE WHEN i.interface_id IS NULL THEN 'dead_interface'
            WHEN npi IS NULL THEN 'ineligible_provider'
            WHEN p.code_id IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM code_rows r WHERE r.family = p.family AND r.code_id = p.code_id)
                THEN 'code_gone'
            WHEN lower(rtrim(p.code, ' ')) IS DISTINCT FROM lower(trim(npi, ' ')) THEN 'outdated_value'
            WHEN lower(rtrim(p.code, ' ')) = lower(rtrim(c.code, ' ')) THEN 'already_present'
            WHEN p.code_id IS DISTINCT FROM c.code_id THEN 'wrong_target'
            ELSE 'valid' END AS verdict
FROM pending_actions p
LEFT JOIN live_interfaces i USING (family, interface_id)
LEFT JOIN eligible_providers USING (provider_id)
LEFT JOIN provider_codes c USING (family, interface_id, provider_id)

-- What the plan does for each provider on each automated interface, or the first rule that keeps it out.
-- uses: discover_interfaces, eligible_providers, ready_facilities, encounter_activity, provider_status
-- uses: skipped_gaps, mapping_actions
SELECT family, interface_id, provider_id,
       CASE WHEN user_id IS NULL THEN 'no_account'
            WHEN (status = 0 AND user_type = 1 AND deleted = 0 AND lower(last_name) NOT LIKE 'zz%') IS NOT TRUE
                THEN 'inactive_account'
            WHEN coalesce(p.facility_id, 0) = 0 THEN 'no_home'
            WHEN length(rtrim(p.npi, ' ')) IS DISTINCT FROM 10 THEN 'bad_npi'
            WHEN provider_id NOT IN (SELECT provider_id FROM eligible_providers) THEN 'excluded_group'
            WHEN facility_code IS NULL THEN 'facility_not_ready'
            WHEN first_appt IS NULL THEN 'no_appointment'
            WHEN is_correct = 1 THEN 'correct'
            ELSE coalesce(reason, lower(action_type)) END AS outcome
FROM (SELECT * FROM providers, discover_interfaces) p
LEFT JOIN users ON user_id = provider_id
LEFT JOIN ready_facilities USING (family, interface_id, facility_id)
LEFT JOIN encounter_activity USING (provider_id, facility_id)
LEFT JOIN provider_status USING (family, interface_id, provider_id)
LEFT JOIN skipped_gaps USING (family, interface_id, provider_id)
LEFT JOIN mapping_actions USING (family, interface_id, provider_id)

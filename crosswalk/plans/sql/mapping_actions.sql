-- The insert or update that closes each gap that is not skipped.
-- uses: mapping_gaps, skipped_gaps
SELECT family, interface_id, provider_id, facility_id,
       CASE WHEN code_id IS NULL THEN 'Insert' ELSE 'Update' END AS action_type, code_id, new_code
FROM mapping_gaps
ANTI JOIN skipped_gaps USING (family, interface_id, provider_id)

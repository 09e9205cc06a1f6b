-- Each mapping that one cycle touches, before and after.
-- uses: cycle_entries, cycle_codes, cycle_providers, provider_codes
SELECT family, interface_id, provider_id, applied, earlier.code AS code_before, later.code AS code_after,
       coalesce(versions, 0) AS versions_after, hl7_id AS hl7_after
FROM (SELECT family, interface_id, provider_id, count(*) AS applied FROM cycle_entries GROUP BY ALL)
LEFT JOIN provider_codes earlier USING (family, interface_id, provider_id)
LEFT JOIN (SELECT *, item_id AS provider_id FROM cycle_codes WHERE kind = 'D') later
    USING (family, interface_id, provider_id)
LEFT JOIN cycle_providers USING (provider_id)
WHERE interface_id IS NOT NULL AND provider_id IS NOT NULL

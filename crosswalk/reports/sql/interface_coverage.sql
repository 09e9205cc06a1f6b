-- Correct, missing and wrong mappings by facility, interface, family and in all.
-- uses: mappings_in_scope
SELECT CASE grouping(family, interface_id, facility_id)
           WHEN 0 THEN 'facility' WHEN 1 THEN 'interface' WHEN 3 THEN 'family' ELSE 'all' END AS grain,
       family, interface_id, facility_id,
       count(*) AS in_scope,
       count(*) FILTER (is_correct = 1) AS correct,
       count(*) FILTER (code_id IS NULL) AS missing,
       count(*) FILTER (is_correct = 0 AND code_id IS NOT NULL) AS wrong,
       count(DISTINCT provider_id) AS provider_count,
       count(*) FILTER (is_correct = 1) / nullif(count(*), 0) AS correct_share
FROM mappings_in_scope
GROUP BY ROLLUP (family, interface_id, facility_id)

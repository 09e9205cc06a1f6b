-- Each office's gaps on each live interface, before and after one cycle.
-- uses: mapping_gaps, cycle_gaps
SELECT family, interface_id, facility_id,
       count(*) FILTER (NOT is_after) AS gaps_before,
       count(*) FILTER (is_after) AS gaps,
       count(*) FILTER (is_after AND versions IS NULL) AS missing,
       count(*) FILTER (is_after AND versions IS NOT NULL) AS wrong
FROM (
    SELECT family, interface_id, facility_id, false AS is_after, NULL AS versions FROM mapping_gaps
    UNION ALL
    SELECT family, interface_id, facility_id, true, versions FROM cycle_gaps
)
GROUP BY family, interface_id, facility_id

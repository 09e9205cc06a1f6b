-- Groups of active offices that are chained together by providers who work at two of them.
-- uses: encounter_activity, active_facilities
WITH RECURSIVE works_at AS (
    SELECT provider_id, facility_id
    FROM encounter_activity JOIN active_facilities USING (facility_id)
    WHERE appointments >= 2 AND provider_id <> 0
), neighbours AS (
    SELECT DISTINCT one.facility_id, other.facility_id AS neighbour
    FROM works_at one JOIN works_at other USING (provider_id)
), reached(facility_id, origin) AS (
    SELECT facility_id, facility_id FROM active_facilities
    UNION
    SELECT neighbour, origin FROM reached JOIN neighbours USING (facility_id) WHERE origin < neighbour
), members AS (
    SELECT facility_id, min(origin) AS rollout_id FROM reached GROUP BY facility_id
)
SELECT facility_id, rollout_id, facility_count, provider_count
FROM members
JOIN (
    SELECT rollout_id, count(DISTINCT facility_id) AS facility_count, count(DISTINCT provider_id) AS provider_count
    FROM members LEFT JOIN works_at USING (facility_id)
    GROUP BY rollout_id
) USING (rollout_id)

-- Clusters of providers that are chained together by a shared NPI or HL7 id.
WITH RECURSIVE holdings AS (
    SELECT DISTINCT *
    FROM (SELECT provider_id, unnest([trim(npi, ' '), trim(hl7_id, ' ')]) AS identifier FROM providers)
    WHERE regexp_full_match(identifier, '[0-9]{10}') AND left(identifier, 7) NOT IN ('9999999', '0000000')
), neighbours AS (
    SELECT one.provider_id, other.provider_id AS neighbour FROM holdings one JOIN holdings other USING (identifier)
), reached(provider_id, origin) AS (
    SELECT provider_id, provider_id FROM providers
    UNION
    SELECT neighbour, origin FROM reached JOIN neighbours USING (provider_id) WHERE origin < neighbour
), members AS (
    SELECT provider_id, min(origin) AS cluster_id FROM reached GROUP BY provider_id
)
SELECT provider_id, cluster_id, cluster_size, identifier_count
FROM members
JOIN (
    SELECT cluster_id, count(DISTINCT provider_id) AS cluster_size, count(DISTINCT identifier) AS identifier_count
    FROM members LEFT JOIN holdings USING (provider_id)
    GROUP BY cluster_id
) USING (cluster_id)

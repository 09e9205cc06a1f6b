-- All pairs at one facility with the same first name whose surnames are at most one edit apart.
WITH people AS (
    SELECT provider_id, facility_id, lower(trim(first_name, ' ')) AS given, lower(trim(last_name, ' ')) AS s,
           nullif(lower(trim(npi, ' ')), '') AS npi_key
    FROM providers JOIN users ON user_id = provider_id
    WHERE facility_id <> 0 AND given <> '' AND s <> ''
)
SELECT a.provider_id, b.provider_id AS other_provider_id, facility_id, if(a.s = b.s, 0, 1) AS name_distance,
       if(a.npi_key = b.npi_key, 1, 0) AS same_npi
FROM people a
JOIN people b USING (facility_id, given)
WHERE a.provider_id < b.provider_id AND list_bool_or([
    a.s[:i - 1] = b.s[:i - 1] AND (a.s[i + 1:] IN (b.s[i:], b.s[i + 1:]) OR a.s[i:] = b.s[i + 1:])
    FOR i IN range(1, least(length(a.s), length(b.s)) + 2)
])

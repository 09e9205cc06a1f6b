-- Each encounter once, with its month or the problem that it is quarantined for.
SELECT * EXCLUDE (problem), if(problem IS NULL, CAST(date_trunc('month', enc_ts) AS DATE), NULL) AS enc_month, problem
FROM (
    SELECT DISTINCT *,
           CASE WHEN provider_id IS NULL THEN 'provider_id'
                WHEN facility_id IS NULL THEN 'facility_id'
                WHEN enc_ts IS NULL THEN 'enc_ts' END AS problem
    FROM encounters
)

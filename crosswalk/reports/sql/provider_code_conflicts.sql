-- Providers whom the live interfaces know by different codes.
-- uses: provider_codes, live_interfaces
SELECT provider_id, CAST(sum(votes) OVER own AS BIGINT) AS mappings, count(*) OVER own AS distinct_codes,
       code_key AS majority_code, votes AS majority_count,
       if(code_key = lower(rtrim(npi, ' ')), 1, 0) AS majority_is_npi
FROM (
    SELECT provider_id, npi, lower(rtrim(code, ' ')) AS code_key, count(*) AS votes
    FROM provider_codes
    JOIN live_interfaces USING (family, interface_id)
    JOIN providers USING (provider_id)
    WHERE rtrim(code, ' ') <> ''
    GROUP BY ALL
)
WINDOW own AS (PARTITION BY provider_id)
QUALIFY count(*) OVER own > 1 AND row_number() OVER (own ORDER BY votes DESC, code_key) = 1

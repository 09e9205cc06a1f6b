-- Why each provider code in force differs from its provider's NPI.
-- uses: provider_codes
WITH npis AS (
    SELECT provider_id, npi, lower(rtrim(npi, ' ')) AS n FROM providers WHERE length(rtrim(npi, ' ')) = 10
)
SELECT family, code_id, interface_id, provider_id, code, npi,
       CASE WHEN coalesce(c, '') = '' THEN 'empty'
            WHEN regexp_replace(c, '[ \t\r\n\x{a0}]', '', 'g') = regexp_replace(n, '[ \t\r\n\x{a0}]', '', 'g')
                THEN 'white_space'
            WHEN list_bool_or([c = n[:i - 1] || n[i + 1] || n[i] || n[i + 2:] FOR i IN range(1, 10)])
                THEN 'swapped'
            WHEN list_bool_or([
                c[:i - 1] = n[:i - 1] AND (c[i + 1:] IN (n[i:], n[i + 1:]) OR c[i:] = n[i + 1:])
                FOR i IN range(1, 12)
            ]) THEN 'typo'
            WHEN c IN (SELECT n FROM npis) AND left(c, 7) NOT IN ('9999999', '0000000') THEN 'other_provider'
            ELSE 'other' END AS cause
FROM (SELECT *, lower(rtrim(code, ' ')) AS c FROM provider_codes)
JOIN npis USING (provider_id)
WHERE c IS DISTINCT FROM n

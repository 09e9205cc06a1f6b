-- A verdict on each provider's NPI, and the number of providers who hold a real-looking one.
SELECT *, if(verdict IN ('valid', 'bad_check_digit'), count(*) OVER (PARTITION BY rtrim(npi, ' ')), NULL) AS holders
FROM (
    SELECT provider_id, npi,
           CASE WHEN coalesce(bare, '') = '' THEN 'missing'
                WHEN length(bare) <> 10 THEN 'bad_length'
                WHEN left(bare, 7) IN ('9999999', '0000000') THEN 'placeholder'
                WHEN regexp_matches(bare, '[^0-9]') THEN 'not_digits'
                WHEN list_sum([term // 10 + term % 10 FOR term IN luhn_terms]) % 10 <> 0 THEN 'bad_check_digit'
                ELSE 'valid' END AS verdict
    FROM (
        SELECT *, rtrim(npi, ' ') AS bare,
               [TRY_CAST(('80840' || npi)[place] AS INTEGER) * (2 - place % 2) FOR place IN range(1, 16)]
                   AS luhn_terms
        FROM providers
    )
)

-- Values on at least one in a thousand of a family's provider code rows.
-- uses: code_rows
SELECT family, code_key, count(*) AS occurrences, total_rows
FROM (
    SELECT family, lower(rtrim(code, ' ')) AS code_key, count(*) OVER (PARTITION BY family) AS total_rows
    FROM code_rows
    WHERE kind = 'D' AND rtrim(code, ' ') <> ''
)
GROUP BY family, code_key, total_rows
HAVING count(*) * 1000 >= total_rows

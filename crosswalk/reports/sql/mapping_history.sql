-- The periods in which a provider's mapping had one value.
-- uses: provider_changes
WITH instants AS (
    SELECT family, interface_id, provider_id, updated_at, max(value) AS value FROM provider_changes GROUP BY ALL
), openings AS (
    SELECT *, row_number() OVER (mapping ORDER BY updated_at DESC) AS instants_left
    FROM instants
    WINDOW mapping AS (PARTITION BY family, interface_id, provider_id)
    QUALIFY updated_at = min(updated_at) OVER mapping
         OR value IS DISTINCT FROM lag(value) OVER (mapping ORDER BY updated_at)
)
SELECT family, interface_id, provider_id, row_number() OVER history AS version_no, value,
       updated_at AS valid_from, lead(updated_at) OVER history AS valid_to,
       instants_left - lead(instants_left, 1, 0) OVER history AS entries
FROM openings
WINDOW history AS (PARTITION BY family, interface_id, provider_id ORDER BY updated_at)

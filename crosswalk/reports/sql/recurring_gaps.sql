-- Mappings that were queued again after a fix.
-- uses: queue_entries
SELECT family, interface_id, provider_id, count(*) AS actions,
       count(*) FILTER (fixed_at <= created_at) AS return_count,
       min((epoch_us(created_at) - epoch_us(fixed_at)) // 1000000) FILTER (fixed_at <= created_at)
           AS shortest_hold_seconds,
       max(created_at) FILTER (fixed_at <= created_at) AS last_return_at,
       max(if(is_implemented = 0, 1, 0)) AS is_pending
FROM (
    SELECT *, lag(if(is_implemented = 1, modified_at, NULL))
                  OVER (PARTITION BY family, interface_id, provider_id ORDER BY created_at, queue_id) AS fixed_at
    FROM queue_entries
    WHERE interface_id IS NOT NULL AND provider_id IS NOT NULL
)
GROUP BY family, interface_id, provider_id
HAVING return_count > 0

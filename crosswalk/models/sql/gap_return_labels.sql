-- The fixes that predict_gap_return scores, and whether each came back within 30 days.
-- uses: queue_entries
SELECT queue_id, provider_id,
       CAST(EXISTS (
           SELECT 1 FROM queue_entries other
           WHERE other.family = fix.family AND other.interface_id = fix.interface_id
             AND other.provider_id = fix.provider_id AND other.queue_id <> fix.queue_id
             AND other.created_at > fix.modified_at AND other.created_at <= fix.modified_at + INTERVAL 30 DAY
       ) AS INTEGER) AS came_back
FROM queue_entries fix
WHERE is_implemented = 1 AND interface_id IS NOT NULL AND provider_id IS NOT NULL
  AND modified_at >= TIMESTAMP '2024-01-01' AND modified_at < TIMESTAMP '2024-03-01'

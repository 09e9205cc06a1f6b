-- Pending and done entries, the latter with their turnaround in seconds if their times make sense.
-- uses: queue_entries
SELECT family, interface_id, is_implemented, created_at,
       if(is_implemented = 1 AND modified_at >= created_at, epoch_us(modified_at) - epoch_us(created_at), NULL)
           AS waited_micros,
       waited_micros / 1e6 AS waited
FROM queue_entries
WHERE interface_id IS NOT NULL AND is_implemented IN (0, 1)

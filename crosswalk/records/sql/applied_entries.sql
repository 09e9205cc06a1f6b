-- Done queue entries with the time of their application on the local clock.
-- uses: queue_entries
SELECT *, timezone('America/Chicago', timezone('UTC', modified_at)) AS local_time
FROM queue_entries
WHERE is_implemented = 1

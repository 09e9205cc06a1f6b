-- The queue after the scheduled planning run.
-- uses: planned_queues
SELECT * EXCLUDE (run) FROM planned_queues WHERE run = 'scheduled'

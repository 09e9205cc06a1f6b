-- The queue after planning every PM interface.
-- uses: planned_queues
SELECT * EXCLUDE (run) FROM planned_queues WHERE run = 'pm'

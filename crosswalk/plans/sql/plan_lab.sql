-- The queue after planning every lab.
-- uses: planned_queues
SELECT * EXCLUDE (run) FROM planned_queues WHERE run = 'lab'

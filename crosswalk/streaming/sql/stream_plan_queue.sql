-- The queue once all appointments have arrived in one batch. Other batches would only number new rows otherwise.
-- uses: planned_queues
SELECT * EXCLUDE (run) FROM planned_queues WHERE run = 'continuous'

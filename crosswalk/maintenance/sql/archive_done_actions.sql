-- Where each queue row is after archiving.
SELECT *, if(is_implemented = 1 AND modified_at < TIMESTAMP '2024-01-01', 'archive', 'queue') AS stored_in,
       if(stored_in = 'archive', CAST(date_trunc('month', modified_at) AS DATE), NULL) AS archive_month
FROM mapping_queue

-- Entries queued, finished and open per interface and day, counted afresh for every day.
-- uses: queue_entries
SELECT family, interface_id, queue_day,
       count(*) FILTER (queued_on = queue_day) AS queued,
       count(*) FILTER (finished_on = queue_day) AS finished,
       count(*) FILTER (queued_on <= queue_day AND (finished_on IS NULL OR finished_on > queue_day)) AS backlog
FROM (
    SELECT family, interface_id, CAST(created_at AS DATE) AS queued_on,
           if(is_implemented = 1, CAST(modified_at AS DATE), NULL) AS finished_on
    FROM queue_entries
    WHERE interface_id IS NOT NULL AND (is_implemented = 0 OR (is_implemented = 1 AND modified_at >= created_at))
), (SELECT DATE '2023-04-01' + CAST(later AS INTEGER) AS queue_day FROM range(366) days(later))
GROUP BY family, interface_id, queue_day

-- Waiting times per interface and month of queueing.
-- uses: queue_waits
SELECT family, interface_id, CAST(date_trunc('month', created_at) AS DATE) AS created_month,
       count(*) AS actions, count(*) FILTER (is_implemented = 0) AS pending, count(waited) AS timed,
       count(*) FILTER (waited <= 86400) AS within_day,
       sum(waited_micros) / 1e6 / 3600 / count(waited) AS mean_hours, max(waited) / 3600 AS max_hours,
       (epoch_us(TIMESTAMP '2024-03-31 17:00:00') - epoch_us(min(created_at) FILTER (is_implemented = 0)))
           / 1e6 / 3600 AS oldest_pending_hours
FROM queue_waits
GROUP BY family, interface_id, created_month

-- The days that forecast_queue_inflow forecasts, with their true inflow and the baseline to beat.
-- uses: queue_entries
SELECT family, interface_id, forecast_day,
       count(*) FILTER (CAST(created_at AS DATE) = forecast_day) AS actual,
       count(*) FILTER (CAST(created_at AS DATE) BETWEEN DATE '2024-01-04' AND DATE '2024-01-31') / 28 AS baseline
FROM queue_entries, (SELECT DATE '2024-02-01' + CAST(later AS INTEGER) AS forecast_day FROM range(28) days(later))
WHERE interface_id IS NOT NULL
GROUP BY family, interface_id, forecast_day
HAVING min(created_at) < TIMESTAMP '2024-02-01'

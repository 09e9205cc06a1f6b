-- For each live lab and run date, the distinct providers with an appointment in the date's window.
-- uses: appointments, live_interfaces
WITH run_dates AS (
    SELECT DATE '2023-04-01' + CAST(later AS INTEGER) AS run_date FROM range(366) days(later)
), seen AS (
    SELECT DISTINCT interface_id, run_date, provider_id
    FROM appointments
    JOIN lab_facility_links USING (facility_id)
    JOIN run_dates ON CAST(enc_ts AS DATE) BETWEEN run_date - INTERVAL 1 MONTH AND run_date + INTERVAL 1 MONTH
)
SELECT interface_id, run_date, count(provider_id) AS active_providers
FROM (SELECT * FROM live_interfaces, run_dates WHERE family = 'lab')
LEFT JOIN seen USING (interface_id, run_date)
GROUP BY interface_id, run_date

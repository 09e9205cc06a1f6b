-- The gaps that each live interface would have shown at twelve month ends, with two window widths.
-- uses: provider_status, ready_facilities, appointments, live_interfaces
WITH trials AS (
    SELECT last_day(DATE '2023-04-01' + to_months(CAST(later AS INTEGER))) AS run_date, window_months
    FROM range(12) months(later), (VALUES (1), (3)) widths(window_months)
), found AS (
    SELECT DISTINCT family, interface_id, provider_id, facility_id, run_date, window_months
    FROM provider_status
    JOIN ready_facilities USING (family, interface_id, facility_id)
    JOIN appointments USING (provider_id, facility_id)
    JOIN trials ON CAST(enc_ts AS DATE)
        BETWEEN run_date - to_months(window_months) AND run_date + to_months(window_months)
    WHERE is_correct = 0
)
SELECT family, interface_id, run_date, window_months,
       count(provider_id) AS gaps, count(DISTINCT facility_id) AS gap_facilities
FROM (SELECT * FROM live_interfaces, trials)
LEFT JOIN found USING (family, interface_id, run_date, window_months)
GROUP BY family, interface_id, run_date, window_months

-- The gaps that open or close at each of the next two weekly runs, only because the window moves.
-- uses: provider_status, ready_facilities, appointments
WITH runs AS (
    SELECT DATE '2024-03-31' + 7 * CAST(week AS INTEGER) AS run_date FROM range(1, 3) weeks(week)
), worked AS (
    SELECT run_date, provider_id, facility_id,
           bool_or(day BETWEEN run_date - 7 - to_months(1) AND run_date - 7 + to_months(1)) AS was_working,
           bool_or(day BETWEEN run_date - to_months(1) AND run_date + to_months(1)) AS is_working
    FROM (SELECT *, CAST(enc_ts AS DATE) AS day FROM appointments), runs
    GROUP BY run_date, provider_id, facility_id
)
SELECT run_date, family, interface_id, provider_id, facility_id,
       CASE WHEN is_working THEN 'opened' ELSE 'closed' END AS change
FROM provider_status
JOIN ready_facilities USING (family, interface_id, facility_id)
JOIN worked USING (provider_id, facility_id)
WHERE is_correct = 0 AND was_working <> is_working

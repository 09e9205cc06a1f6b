-- The periods in which a provider worked at a facility without a break of more than 60 days.
-- uses: appointments
WITH days AS (
    SELECT provider_id, facility_id, CAST(enc_ts AS DATE) AS day, count(*) AS booked
    FROM appointments
    WHERE provider_id IS NOT NULL AND facility_id IS NOT NULL AND enc_ts IS NOT NULL
    GROUP BY ALL
), breaks AS (
    SELECT *, day - lag(day) OVER (PARTITION BY provider_id, facility_id ORDER BY day) AS pause FROM days
), numbered AS (
    SELECT *, sum(if(pause <= 60, 0, 1)) OVER (PARTITION BY provider_id, facility_id ORDER BY day) AS period
    FROM breaks
)
SELECT provider_id, facility_id, CAST(period AS INTEGER) AS period_no, min(day) AS first_day,
       max(day) AS last_day, count(*) AS active_days, CAST(sum(booked) AS BIGINT) AS appointments
FROM numbered
GROUP BY provider_id, facility_id, period

WITH standing AS (
    SELECT month_start, enrollment_id, is_open, duedate
    FROM (SELECT unnest(range(DATE '2024-02-01', DATE '2025-02-01', INTERVAL 1 MONTH))::DATE AS month_start)
    JOIN change ON changed_at < month_start
    QUALIFY seq = max(seq) OVER (PARTITION BY month_start, event_id)
),
booked AS (
    SELECT month_start, enrollment_id, max(duedate) < month_start + INTERVAL 2 HOUR AS due
    FROM standing WHERE is_open AND duedate IS NOT NULL GROUP BY month_start, enrollment_id
),
called AS (
    SELECT DISTINCT enrollment_id, date_trunc('month', executiondate)::DATE AS month_start, true AS has_call
    FROM change WHERE is_call AND op = 'I'
)
SELECT month_start, org_unit_id, count(DISTINCT patient_id) AS n_booked,
       count(DISTINCT patient_id) FILTER (due) AS n_due,
       count(DISTINCT patient_id) FILTER (due AND has_call) AS n_called
FROM booked JOIN enrollment USING (enrollment_id) LEFT JOIN called USING (enrollment_id, month_start)
WHERE patient_id IS NOT NULL
GROUP BY ALL

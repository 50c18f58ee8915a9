WITH calendar AS (SELECT unnest(range(DATE '2024-01-01', DATE '2025-02-01', INTERVAL 1 DAY))::DATE AS list_day),
state AS (
    SELECT list_day, patient_id, arg_max(value, seq) AS today,
           arg_max(value, seq) FILTER (changed_at < list_day) AS yesterday
    FROM calendar JOIN list_change ON changed_at::DATE <= list_day GROUP BY list_day, patient_id
)
SELECT list_day, value, count(*) FILTER (today = value) AS n_patients,
       count(*) FILTER (today = value AND yesterday IS DISTINCT FROM value) AS n_entered,
       count(*) FILTER (yesterday = value AND today <> value) AS n_left
FROM (SELECT list_day, unnest(['UPCOMING_VISIT', 'OVERDUE_PENDING_CALL', 'CALLED']) AS value FROM calendar)
LEFT JOIN state USING (list_day)
GROUP BY list_day, value

WITH version AS (
    SELECT patient_id, enrollment_id, is_open, duedate, changed_at::DATE AS day,
           lead(changed_at::DATE) OVER (PARTITION BY event_id ORDER BY changed_at::DATE, seq) AS next_day
    FROM change
),
open_at_midnight AS (
    SELECT *, unnest(generate_series(greatest(day + 1, DATE '2024-01-02'), least(next_day, DATE '2025-02-01'),
           INTERVAL 1 DAY)) AS midnight
    FROM version WHERE is_open
),
write AS (
    SELECT patient_id, changed_at::DATE AS day, seq, value FROM list_change
    UNION
    SELECT patient_id, midnight::DATE, NULL, 'OVERDUE_PENDING_CALL'
    FROM open_at_midnight JOIN (SELECT patient_id, min(changed_at) AS listed_at FROM list_change GROUP BY ALL)
        USING (patient_id)
    WHERE listed_at < midnight
    GROUP BY patient_id, enrollment_id, midnight HAVING max(duedate) < midnight + INTERVAL 2 HOUR
),
step AS (
    SELECT *, row_number() OVER in_order AS n, lag(value) OVER in_order AS old_value FROM write
    WINDOW in_order AS (PARTITION BY patient_id ORDER BY day, seq NULLS FIRST)
)
SELECT patient_id, arg_max(value, n) AS value, count(*) FILTER (seq IS NULL AND old_value <> step.value) AS n_flips,
       count(*) FILTER (seq IS NULL AND old_value = 'CALLED') AS n_called_undone
FROM step
GROUP BY patient_id

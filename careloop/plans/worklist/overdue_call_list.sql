WITH due AS (
    SELECT patient_id, enrollment_id, org_unit_id, max_duedate::DATE AS due_day
    FROM enrollment
    JOIN (SELECT enrollment_id, max(duedate) AS max_duedate FROM event WHERE is_open AND is_live GROUP BY ALL)
        USING (enrollment_id)
    WHERE status = 'ACTIVE' AND max_duedate < '2024-12-10 02:00' AND patient_id IS NOT NULL
      AND patient_id NOT IN (SELECT patient_id FROM status_row WHERE value IN ('DIED', 'TRANSFER'))
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY max_duedate DESC, enrollment_id DESC) = 1
),
entry AS (
    SELECT d.patient_id, d.enrollment_id, d.org_unit_id, (DATE '2024-12-10' - due_day)::INTEGER AS days_overdue,
           a.value AS phone, executiondate AS last_call_at, result AS last_result
    FROM due d
    LEFT JOIN attribute a ON a.patient_id = d.patient_id AND uid = 'atPhoneNum1'
    LEFT JOIN call c ON c.enrollment_id = d.enrollment_id AND is_live AND executiondate >= due_day
        AND executiondate < '2024-12-10'
    QUALIFY row_number() OVER (PARTITION BY d.patient_id ORDER BY executiondate DESC, event_id DESC) = 1
)
SELECT *, row_number() OVER (PARTITION BY org_unit_id ORDER BY last_call_at IS NOT NULL, days_overdue DESC, patient_id)
       AS list_rank
FROM entry

WITH owned AS (SELECT * FROM event WHERE is_live AND patient_id IS NOT NULL),
last_visit AS (
    SELECT patient_id, event_id AS visit_id, executiondate AS visit_at, systolic
    FROM owned WHERE is_visit AND is_attended AND executiondate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY executiondate DESC, event_id DESC) = 1
),
last_call AS (
    SELECT patient_id, event_id AS call_id, executiondate AS call_at, result
    FROM owned WHERE is_call AND executiondate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY executiondate DESC, event_id DESC) = 1
),
last_booking AS (
    SELECT patient_id, event_id AS booking_id, duedate AS booking_due
    FROM owned WHERE is_visit AND is_open AND duedate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY duedate DESC, event_id DESC) = 1
)
SELECT * FROM last_visit FULL JOIN last_call USING (patient_id) FULL JOIN last_booking USING (patient_id)

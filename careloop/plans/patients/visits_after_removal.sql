WITH removal AS (
    SELECT patient_id, event_id AS call_id, implied_status, executiondate AS removed_at
    FROM call WHERE is_live AND executiondate IS NOT NULL AND implied_status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY executiondate DESC, event_id DESC) = 1
)
SELECT r.*, count(*) AS n_visits, min(executiondate) AS first_visit_at
FROM removal r JOIN visit v ON v.patient_id = r.patient_id AND is_live AND is_attended AND executiondate > removed_at
GROUP BY ALL

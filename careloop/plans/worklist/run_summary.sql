WITH due AS (SELECT * FROM due_enrollment LEFT JOIN list_row USING (patient_id) WHERE patient_id IS NOT NULL),
taken AS (
    SELECT patient_id, 'seed' AS job,
           CASE WHEN attribute_id IS NULL THEN 'inserted' WHEN value IS NULL THEN 'conflict'
               ELSE 'skipped' END AS outcome
    FROM due WHERE status = 'ACTIVE'
    UNION ALL
    SELECT patient_id, 'sweep', if(attribute_id IS NULL, 'not_listed', 'updated') FROM due
)
SELECT job, outcome, count(patient_id) AS n_enrollments, count(DISTINCT patient_id) AS n_patients
FROM (VALUES ('seed', 'inserted'), ('seed', 'conflict'), ('seed', 'skipped'), ('sweep', 'updated'),
('sweep', 'not_listed'))
     AS lines(job, outcome)
LEFT JOIN taken USING (job, outcome)
GROUP BY ALL

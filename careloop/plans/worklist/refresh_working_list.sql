WITH before_sweep AS (
    SELECT patient_id, value, lastupdated, 'stored' AS set_by, 0 AS stage, 0 AS seq FROM list_row
    UNION ALL
    SELECT patient_id, 'OVERDUE_PENDING_CALL', TIMESTAMP '2024-12-10', 'seed', 1, 0
    FROM due_enrollment ANTI JOIN list_row USING (patient_id) WHERE status = 'ACTIVE' AND patient_id IS NOT NULL
    UNION ALL
    SELECT patient_id, value, changed_at, 'change', 2, seq FROM list_change WHERE changed_at >= '2024-12-10'
),
writes AS (
    SELECT * FROM before_sweep
    UNION ALL
    SELECT patient_id, 'OVERDUE_PENDING_CALL', TIMESTAMP '2025-02-01', 'sweep', 3, 0
    FROM merged_event SEMI JOIN before_sweep USING (patient_id)
    WHERE is_open GROUP BY patient_id, enrollment_id HAVING max(duedate) < '2025-02-01 02:00'
)
SELECT patient_id, value, lastupdated, set_by FROM writes
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY stage DESC, seq DESC) = 1

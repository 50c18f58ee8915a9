WITH sweep(swept_at) AS (VALUES (TIMESTAMP '2024-12-20'), (TIMESTAMP '2025-01-06'), (TIMESTAMP '2025-01-24')),
matching AS (
    SELECT *, (SELECT count(*) FROM sweep WHERE swept_at <= changed_at) AS sweeps_before
    FROM list_change WHERE changed_at >= '2024-12-10'
),
standing AS (
    SELECT * FROM sweep JOIN (SELECT * FROM event UNION ALL SELECT * FROM recent_change)
      ON op IS NULL OR changed_at < swept_at
    QUALIFY row_number() OVER (PARTITION BY swept_at, event_id ORDER BY op IS NULL, seq DESC) = 1
),
swept AS (
    SELECT DISTINCT patient_id, swept_at FROM standing s
    WHERE patient_id IN (SELECT patient_id FROM list_row)
       OR patient_id IN (SELECT patient_id FROM matching WHERE matching.changed_at < s.swept_at)
    GROUP BY patient_id, enrollment_id, swept_at HAVING max(duedate) FILTER (is_open) < swept_at + INTERVAL 2 HOUR
),
write AS (
    SELECT patient_id, -1 AS sweeps_before, NULL AS seq, value, 'stored' AS set_by, lastupdated FROM list_row
    UNION ALL
    SELECT patient_id, sweeps_before, seq, value, 'change', changed_at FROM matching
    QUALIFY seq = max(seq) OVER (PARTITION BY patient_id ORDER BY sweeps_before, seq)
    UNION ALL
    SELECT patient_id, (SELECT count(*) FROM sweep WHERE sweep.swept_at <= swept.swept_at), NULL,
           'OVERDUE_PENDING_CALL', 'sweep', swept_at
    FROM swept
)
SELECT patient_id, value, set_by, lastupdated, count(*) FILTER (set_by = 'sweep') OVER (PARTITION BY patient_id) AS n_sweeps
FROM write
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY sweeps_before DESC, seq DESC NULLS LAST) = 1

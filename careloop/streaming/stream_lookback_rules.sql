WITH version AS (
    SELECT *, lead(seq, 1, 9223372036854775807) OVER (PARTITION BY event_id ORDER BY seq) AS until_seq
    FROM (SELECT * REPLACE (-9223372036854775807 AS seq) FROM event UNION ALL SELECT * FROM recent_change)
),
written AS (
    SELECT *, is_visit AND op IS NOT NULL AS is_judged,
           (SELECT max(p.executiondate) FROM version p
            WHERE p.is_visit AND p.enrollment_id = v.enrollment_id AND p.seq < v.seq AND p.until_seq > v.seq
              AND p.executiondate < v.executiondate) AS previous_at
    FROM version v WHERE until_seq = 9223372036854775807
),
final_status AS (
    SELECT patient_id, coalesce(arg_max(implied_status, seq) FILTER (is_call), value) AS patient_status
    FROM status_row LEFT JOIN recent_change USING (patient_id) GROUP BY patient_id, value
)
SELECT v.event_id, if(is_judged AND v.status = 'OVERDUE', 'SCHEDULE', v.status) AS status,
       c.event_id AS call_id, c.executiondate AS first_call_at,
       if(list_contains(c.elements, 'q362A7evMYt'), c.result, v.result) AS result,
       if(c.event_id IS NULL, v.n_cells, list_unique(v.elements || c.elements || ['XMtcYl6Y3Jp']))::INTEGER AS n_cells,
       patient_status
FROM written v
LEFT JOIN final_status s ON s.patient_id = v.patient_id
LEFT JOIN (SELECT * FROM version WHERE is_call) c
  ON is_judged AND v.is_attended AND c.enrollment_id = v.enrollment_id AND c.seq < v.seq AND c.until_seq > v.seq
 AND c.executiondate >= previous_at AND c.executiondate < v.executiondate
QUALIFY row_number() OVER (
    PARTITION BY v.event_id ORDER BY date_trunc('month', c.executiondate) DESC, c.executiondate, c.event_id) = 1

WITH version AS (
    SELECT *, lead(seq, 1, 9223372036854775807) OVER (PARTITION BY event_id ORDER BY seq) AS until_seq
    FROM (SELECT * REPLACE (-9223372036854775807 AS seq) FROM event UNION ALL SELECT * FROM recent_change)
),
written AS (
    SELECT *, (SELECT max(p.executiondate) FROM version p
               WHERE p.is_visit AND p.enrollment_id = v.enrollment_id AND p.seq <= v.seq AND p.until_seq > v.seq
                 AND p.executiondate < v.executiondate) AS previous_at
    FROM version v WHERE is_visit AND until_seq = 9223372036854775807
)
SELECT v.event_id AS visit_id, if(v.op IS NULL, 'backfill', 'stream') AS judged_by,
       if(v.status = 'OVERDUE', 'SCHEDULE', v.status) AS status, c.event_id AS call_id, c.executiondate AS first_call_at
FROM written v LEFT JOIN (SELECT * FROM version WHERE is_call) c
  ON v.is_attended AND c.enrollment_id = v.enrollment_id AND c.seq <= v.seq AND c.until_seq > v.seq
 AND c.executiondate >= previous_at AND c.executiondate < v.executiondate
QUALIFY row_number() OVER (PARTITION BY v.event_id ORDER BY date_trunc('month', c.executiondate) DESC, c.executiondate,
c.event_id) = 1

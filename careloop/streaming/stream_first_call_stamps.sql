WITH RECURSIVE version AS (
    SELECT *, lead(seq) OVER (PARTITION BY event_id ORDER BY seq) AS until_seq FROM change WHERE is_visit
),
entry AS (
    SELECT v.event_id AS visit_id, c.seq, c.event_id AS call_id, c.executiondate AS call_at,
           c.executiondate::DATE AS day
    FROM change c JOIN version v
      ON v.enrollment_id = c.enrollment_id AND v.seq < c.seq AND (until_seq IS NULL OR until_seq > c.seq)
     AND v.is_live AND v.status = 'SCHEDULE' AND v.duedate::DATE < c.executiondate::DATE
    WHERE c.is_call AND c.op = 'I'
    QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY v.duedate DESC, v.event_id DESC) = 1
    UNION ALL
    SELECT event_id, seq, NULL, NULL, stamp_day FROM version WHERE has_stamp
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY seq) AS n FROM entry),
state(visit_id, n, wrote, held_day) AS (
    SELECT visit_id, n, call_id IS NOT NULL, day FROM numbered WHERE n = 1
    UNION ALL
    SELECT e.visit_id, e.n, call_id IS NOT NULL
           AND coalesce(day < held_day OR day > last_day(held_day), false) AS writes,
           if(writes OR call_id IS NULL, day, held_day)
    FROM state s JOIN numbered e ON e.visit_id = s.visit_id AND e.n = s.n + 1
)
SELECT visit_id, arg_max(call_id, n) AS call_id, arg_max(call_at, n) AS first_call_at, count(*) AS n_writes
FROM state JOIN numbered USING (visit_id, n)
WHERE wrote
GROUP BY ALL

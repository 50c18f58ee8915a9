WITH RECURSIVE version AS (
    SELECT *, lead(seq) OVER (PARTITION BY event_id ORDER BY seq) AS until_seq
    FROM (SELECT * REPLACE (-9223372036854775807 AS seq) FROM visit UNION ALL SELECT * FROM recent_change
    WHERE is_visit)
),
entry AS (
    SELECT v.event_id AS visit_id, c.seq, c.executiondate AS call_at, c.executiondate::DATE AS day
    FROM recent_change c JOIN version v
      ON v.enrollment_id = c.enrollment_id AND v.seq < c.seq AND (until_seq IS NULL OR until_seq > c.seq)
     AND v.is_live AND v.status = 'SCHEDULE' AND v.duedate::DATE < c.executiondate::DATE
    WHERE c.is_call AND c.op = 'I'
    QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY v.duedate DESC, v.event_id DESC) = 1
    UNION ALL
    SELECT event_id, seq, NULL, stamp_day FROM version WHERE has_stamp
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY seq) AS n FROM entry),
state(event_id, n, replaced, held_day, stamped_at) AS (
    SELECT visit_id, n, true, day, call_at FROM numbered WHERE n = 1
    UNION ALL
    SELECT visit_id, e.n, call_at IS NULL OR coalesce(day < held_day OR day > last_day(held_day), false) AS replaces,
           if(replaces, day, held_day), if(replaces, call_at, stamped_at)
    FROM state s JOIN numbered e ON visit_id = event_id AND e.n = s.n + 1
),
per_patient AS (
    SELECT patient_id, count(*) AS n_events, count(stamped_at) AS n_stamped, max(stamped_at) AS last_stamp
    FROM merged_event
    LEFT JOIN (SELECT event_id, arg_max_null(stamped_at, n) AS stamped_at FROM state GROUP BY ALL) USING (event_id)
    WHERE patient_id IS NOT NULL GROUP BY ALL
),
final_status AS (
    SELECT patient_id, coalesce(arg_max(implied_status, seq) FILTER (is_call AND op = 'I'), value) AS patient_status
    FROM status_row LEFT JOIN recent_change USING (patient_id) GROUP BY patient_id, value
),
final_list AS (
    SELECT patient_id, first(value ORDER BY seq DESC NULLS LAST) AS working_list
    FROM (SELECT * FROM list_row UNION ALL BY NAME SELECT * FROM list_change WHERE changed_at >= '2024-12-10')
    GROUP BY ALL
)
SELECT patient_id, patient_status, working_list, coalesce(n_events, 0) AS n_events, coalesce(n_stamped, 0) AS n_stamped,
       last_stamp
FROM final_status FULL JOIN final_list USING (patient_id) FULL JOIN per_patient USING (patient_id)

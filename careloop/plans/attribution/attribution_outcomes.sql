SELECT event_id, 'call' AS kind, visit_id AS target_id,
       CASE WHEN visit_id IS NULL THEN 'no_overdue_visit'
            WHEN visit_stamp IS NOT NULL AND visit_stamp_day IS NULL THEN 'failed'
            WHEN wrote THEN 'stamped' ELSE 'ignored' END AS outcome
FROM call LEFT JOIN judged_call USING (event_id)
UNION ALL
SELECT visit_id, 'visit', NULL, if(call_id IS NULL, 'no_previous_call', 'enriched')
FROM gap LEFT JOIN credit USING (visit_id)

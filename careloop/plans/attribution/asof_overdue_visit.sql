SELECT event_id AS call_id, c.enrollment_id, c.executiondate AS call_at, visit_id, visit_due AS duedate,
       (c.executiondate::DATE - visit_due::DATE)::INTEGER AS days_overdue
FROM call c LEFT JOIN targeted_call USING (event_id)

SELECT event_id, status AS old_status, if(is_visit AND status = 'OVERDUE', 'SCHEDULE', status) AS status_visits_only,
       if(status = 'OVERDUE', 'SCHEDULE', status) AS status_all_stages, duedate, lastupdated
FROM event

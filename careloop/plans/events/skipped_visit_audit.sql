SELECT seq, event_id AS visit_id, org_unit_id, storedby, changed_at AS skipped_at, booked_due,
       booked_due IS NOT NULL AND booked_due IS DISTINCT FROM duedate AS due_lost,
       (changed_at::DATE - booked_due::DATE)::INTEGER AS days_overdue
FROM (SELECT *, lag(duedate) OVER (PARTITION BY event_id ORDER BY seq) AS booked_due FROM change)
WHERE is_visit AND op = 'U' AND status = 'SKIPPED' AND old_status IN ('SCHEDULE', 'OVERDUE')

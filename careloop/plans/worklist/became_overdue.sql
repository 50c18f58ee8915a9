SELECT seq, event_id, patient_id, old_status, duedate, changed_at,
       (changed_at::DATE - duedate::DATE)::INTEGER AS days_past_due
FROM change
WHERE op = 'U' AND status = 'OVERDUE' AND old_status <> 'OVERDUE'

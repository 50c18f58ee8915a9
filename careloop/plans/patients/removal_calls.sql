SELECT event_id AS call_id, patient_id, executiondate AS call_at, reason, implied_status
FROM call
WHERE result = 'REMOVE_FROM_OVERDUE'

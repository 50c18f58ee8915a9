SELECT enrollment_id, patient_id, max_duedate, (DATE '2024-12-10' - max_duedate::DATE)::INTEGER AS days_overdue
FROM due_enrollment LEFT JOIN list_row USING (patient_id)
WHERE status = 'ACTIVE' AND patient_id IS NOT NULL AND value IS NULL

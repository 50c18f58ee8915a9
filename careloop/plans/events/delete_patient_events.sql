SELECT event_id, enrollment_id, status, deleted, lastupdated, n_cells
FROM event
ANTI JOIN (SELECT patient_id FROM patient JOIN event_requests USING (patient_uid) WHERE kind = 'DELETE')
    USING (patient_id)

SELECT patient_id, value AS old_value, swept, if(swept, 'OVERDUE_PENDING_CALL', value) AS value, created,
       if(swept, TIMESTAMP '2024-12-10', lastupdated) AS lastupdated, if(swept, 'trigger', storedby) AS storedby
FROM (SELECT *, EXISTS (SELECT 1 FROM due_enrollment d WHERE d.patient_id = l.patient_id) AS swept FROM list_row l)

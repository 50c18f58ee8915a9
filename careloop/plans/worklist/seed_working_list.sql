SELECT patient_id, patient_uid,
       CASE WHEN attribute_id IS NULL THEN 'inserted' WHEN l.value IS NULL THEN 'conflict'
           ELSE 'skipped' END AS outcome,
       if(attribute_id IS NULL, 'OVERDUE_PENDING_CALL', l.value) AS value,
       if(attribute_id IS NULL, TIMESTAMP '2024-12-10', created) AS created,
       if(attribute_id IS NULL, TIMESTAMP '2024-12-10', lastupdated) AS lastupdated,
       if(attribute_id IS NULL, 'trigger', storedby) AS storedby
FROM (SELECT DISTINCT patient_id FROM due_enrollment WHERE status = 'ACTIVE' AND patient_id IS NOT NULL)
LEFT JOIN patient USING (patient_id)
LEFT JOIN list_row l USING (patient_id)

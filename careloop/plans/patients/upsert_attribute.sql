SELECT patient_id, attribute_id, if(written_at IS NULL, value, last_value) AS value,
       if(a.patient_id IS NULL, first_created, created) AS created, coalesce(written_at, lastupdated) AS lastupdated,
       if(written_at IS NULL, storedby, 'trigger') AS storedby,
       CASE WHEN written_at IS NULL THEN 'kept' WHEN a.patient_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM attribute a FULL JOIN attribute_write USING (patient_id, attribute_id)

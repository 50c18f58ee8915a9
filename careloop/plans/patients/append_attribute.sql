SELECT patient_id, attribute_id, first_value AS value, TIMESTAMP '2025-02-01' AS created,
       TIMESTAMP '2025-02-01' AS lastupdated, 'trigger' AS storedby
FROM attribute_write ANTI JOIN attribute USING (patient_id, attribute_id)

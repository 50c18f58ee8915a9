WITH written AS (
    SELECT patient_id, arg_max(value, seq) AS value, arg_max(changed_at, seq) AS changed_at,
           arg_min_null(created, seq) AS created
    FROM list_change JOIN enrollment USING (enrollment_id, patient_id) GROUP BY ALL
)
SELECT patient_id, coalesce(w.value, l.value) AS value, if(attribute_id IS NULL, w.created, l.created) AS created,
       coalesce(changed_at, lastupdated) AS lastupdated, if(w.value IS NULL, storedby, 'trigger') AS storedby,
       CASE WHEN w.value IS NULL THEN 'kept' WHEN attribute_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM list_row l FULL JOIN written w USING (patient_id)

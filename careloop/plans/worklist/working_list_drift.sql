SELECT patient_id,
       CASE WHEN attribute_id IS NULL THEN 'missing_row' WHEN expected_value IS NULL THEN 'no_source'
           ELSE 'wrong_value' END AS issue,
       value AS stored_value, expected_value
FROM list_row
FULL JOIN (SELECT patient_id, arg_max(value, seq) AS expected_value FROM list_change WHERE changed_at < '2024-12-10'
GROUP BY ALL)
USING (patient_id)
WHERE expected_value IS NULL OR value IS DISTINCT FROM expected_value

SELECT patient_id, value AS old_value, coalesce(implied_status, value) AS value, call_id, lastupdated, storedby
FROM status_row LEFT JOIN reported_status USING (patient_id)

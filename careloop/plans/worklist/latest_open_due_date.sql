SELECT enrollment_id, n_open, max_duedate, coalesce(max_duedate < '2024-12-10 02:00', false) AS is_due,
       coalesce(status = 'ACTIVE', false) AS is_active, attribute_id IS NOT NULL AS is_listed,
       value IS NOT NULL AS has_value
FROM appointment LEFT JOIN enrollment USING (enrollment_id) LEFT JOIN list_row USING (patient_id)

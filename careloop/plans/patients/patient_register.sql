SELECT p.patient_id, patient_uid,
       max(value) FILTER (uid = 'atFullName1') AS full_name,
       max(value) FILTER (uid = 'atSexCode01') AS sex,
       max(value) FILTER (uid = 'atBirthDay1') AS birth_date,
       max(value) FILTER (uid = 'atPhoneNum1') AS phone,
       max(value) FILTER (uid = 'atCardNumb1') AS card,
       max(value) FILTER (uid = 'fI1P3Mg1zOZ') AS patient_status,
       max(value) FILTER (uid = 'rgeuEnAI0nj') AS working_list,
       (SELECT count(*) FROM enrollment e WHERE e.patient_id = p.patient_id) AS n_enrollments,
       (SELECT count(*) FROM enrollment e WHERE e.patient_id = p.patient_id AND status = 'ACTIVE') AS n_active,
       (SELECT min(e.created) FROM enrollment e WHERE e.patient_id = p.patient_id) AS first_enrolled
FROM patient p LEFT JOIN attribute a ON a.patient_id = p.patient_id
GROUP BY p.patient_id, patient_uid

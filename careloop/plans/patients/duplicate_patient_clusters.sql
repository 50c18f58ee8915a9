WITH RECURSIVE details AS (
    SELECT patient_id, upper(regexp_replace(max(value) FILTER (uid = 'atCardNumb1'), '[^A-Za-z0-9]', '', 'g')) AS card,
           regexp_replace(max(value) FILTER (uid = 'atPhoneNum1'), '[^0-9]', '', 'g') AS phone,
           max(value) FILTER (uid = 'atBirthDay1') AS born
    FROM patient JOIN attribute USING (patient_id) GROUP BY ALL
),
link AS (
    SELECT a.patient_id, b.patient_id AS other FROM details a JOIN details b USING (card) WHERE card <> ''
    UNION
    SELECT a.patient_id, b.patient_id FROM details a JOIN details b USING (phone, born)
    WHERE len(phone) >= 7 AND trim(phone, '0') <> ''
        AND try_cast(regexp_extract(born, :date_text) AS TIMESTAMP) IS NOT NULL
),
reach(patient_id, other) AS (
    SELECT patient_id, patient_id FROM patient
    UNION
    SELECT r.patient_id, l.other FROM reach r JOIN link l ON l.patient_id = r.other
)
SELECT patient_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL

WITH request AS (SELECT * FROM event_requests WHERE kind = 'FIND'),
flagged AS (
    SELECT event_id,
           EXISTS (SELECT 1 FROM request r WHERE r.patient_uid = p.patient_uid) AS by_patient,
           EXISTS (SELECT 1 FROM request r WHERE r.programstageinstanceid = event_id) AS by_id,
           event_uid, patient_uid, status, duedate, executiondate
    FROM event LEFT JOIN patient p USING (patient_id)
)
SELECT * FROM flagged WHERE by_patient OR by_id

SELECT event_id, enrollment_id, stage_uid, o.uid AS org_unit_uid, n.patient_id, patient_uid,
       n.status AS enrollment_status, n.created AS enrollment_created
FROM event e
LEFT JOIN enrollment n USING (enrollment_id)
LEFT JOIN patient p ON p.patient_id = n.patient_id
LEFT JOIN org_units o ON o.organisationunitid = e.org_unit_id

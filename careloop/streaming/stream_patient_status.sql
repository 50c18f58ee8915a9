SELECT mode, s.patient_id, coalesce(arg_max(implied_status, seq), value) AS value, max(seq) AS seq, s.lastupdated
FROM (SELECT *, unnest(['inserts', 'inserts_and_updates']) AS mode FROM status_row) s
LEFT JOIN (SELECT * FROM change WHERE is_call AND implied_status IS NOT NULL) c
  ON c.patient_id = s.patient_id AND (op = 'I' OR mode = 'inserts_and_updates')
GROUP BY mode, s.patient_id, s.value, s.lastupdated

SELECT c.seq, c.event_id AS call_id, enrollment_id, c.executiondate AS call_at, c.result,
       min(v.executiondate) AS returned_at
FROM change c JOIN change v USING (enrollment_id)
WHERE c.is_call AND c.op = 'I' AND v.is_visit AND v.is_attended
  AND v.executiondate > c.executiondate AND v.executiondate <= c.executiondate + INTERVAL 360 HOUR
GROUP BY ALL

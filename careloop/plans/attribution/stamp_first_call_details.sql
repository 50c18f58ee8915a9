SELECT visit_id, v.enrollment_id, v.status, c.event_id AS call_id, c.executiondate AS first_call_at,
       if(list_contains(c.elements, 'q362A7evMYt'), c.result, v.result) AS result,
       if(list_contains(c.elements, 'MZkqsWH2KSe'), c.reason, v.reason) AS reason,
       (1 + list_unique(v.elements || list_intersect(c.elements, ['q362A7evMYt', 'MZkqsWH2KSe'])))::INTEGER AS n_cells
FROM targeted_call c JOIN visit v ON v.event_id = visit_id
WHERE NOT v.has_stamp
QUALIFY c.seq = min(c.seq) OVER (PARTITION BY visit_id)

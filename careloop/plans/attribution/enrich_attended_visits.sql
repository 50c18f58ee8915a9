SELECT visit_id, enrollment_id, visit_at, call_id, call_at AS first_call_at,
       max(value) FILTER (element = 'q362A7evMYt') AS result,
       max(value) FILTER (element = 'MZkqsWH2KSe') AS reason,
       max(value) FILTER (element = 'deSystolic1') AS systolic,
       count(*)::INTEGER AS n_cells
FROM credit JOIN enriched_cell USING (visit_id)
GROUP BY ALL

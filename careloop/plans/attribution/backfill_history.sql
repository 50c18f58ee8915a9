WITH enriched AS (
    SELECT visit_id, call_id, call_at, count(*)::INTEGER AS n_cells,
           max(value) FILTER (element = 'q362A7evMYt') AS result
    FROM credit JOIN enriched_cell USING (visit_id) GROUP BY ALL
)
SELECT event_id, if(status = 'OVERDUE', 'SCHEDULE', status) AS status, n.call_id, call_at AS first_call_at,
       coalesce(n.n_cells, e.n_cells) AS n_cells, if(visit_id IS NULL, e.result, n.result) AS result,
       coalesce(r.implied_status, s.value) AS patient_status, e.lastupdated
FROM event e
LEFT JOIN enriched n ON visit_id = event_id
LEFT JOIN status_row s ON s.patient_id = e.patient_id
LEFT JOIN reported_status r ON r.patient_id = s.patient_id

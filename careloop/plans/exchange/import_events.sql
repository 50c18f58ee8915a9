WITH payload AS (
    SELECT doc_id, count(*) AS n_cells, max(value) FILTER (element = 'q362A7evMYt') AS result,
           max(value) FILTER (element = 'deSystolic1') AS systolic
    FROM document_cell GROUP BY ALL
)
SELECT doc_id, error, 'D' || lpad(to_base(doc_id, 36), 10, '0') AS reference, enrollment_id, stage_id, org_unit_id,
       status, executiondate, duedate, coalesce(n_cells, 0)::INTEGER AS n_cells, result, systolic
FROM judged_document LEFT JOIN payload USING (doc_id) WHERE error IS NULL
UNION ALL BY NAME
SELECT doc_id, error FROM judged_document WHERE error IS NOT NULL

SELECT doc_id, true AS accepted, enrollment_id, stage_id, status, executiondate, duedate,
       (SELECT count(*) FROM document_cell c WHERE c.doc_id = d.doc_id)::INTEGER AS n_cells
FROM judged_document d WHERE error IS NULL
UNION ALL BY NAME
SELECT doc_id, false AS accepted FROM judged_document WHERE error IS NOT NULL

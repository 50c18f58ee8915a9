SELECT event_id, if(op IS NULL, NULL, seq) AS last_seq, enrollment_id, status, duedate, executiondate, deleted,
       lastupdated, n_cells
FROM any_row
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY last_seq DESC NULLS LAST) = 1

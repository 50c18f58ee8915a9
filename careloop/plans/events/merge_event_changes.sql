SELECT event_id,
       CASE WHEN op IS NULL THEN 'kept' WHEN event_id IN (SELECT event_id FROM event) THEN 'updated'
           ELSE 'inserted' END AS outcome,
       enrollment_id, status, duedate, executiondate, deleted, lastupdated, n_cells
FROM merged_event

WITH opening AS (
    SELECT * FROM change
    QUALIFY (status, duedate, executiondate, deleted)
        IS DISTINCT FROM lag((status, duedate, executiondate, deleted)) OVER (PARTITION BY event_id ORDER BY seq)
)
SELECT event_id, (row_number() OVER in_order)::INTEGER AS version_no, seq AS from_seq, lead(seq)
       OVER in_order AS to_seq,
       changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to, status, duedate, executiondate, deleted
FROM opening
WINDOW in_order AS (PARTITION BY event_id ORDER BY seq)

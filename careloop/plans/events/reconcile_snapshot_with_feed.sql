WITH logged AS (
    SELECT * FROM change WHERE changed_at < '2024-12-10' QUALIFY seq = max(seq) OVER (PARTITION BY event_id)
),
compared AS (
    SELECT event_id, f.seq, concat_ws(',',
        if(e.deleted IS DISTINCT FROM f.deleted, 'deleted', NULL),
        if(e.duedate IS DISTINCT FROM f.duedate, 'duedate', NULL),
        if(e.payload IS DISTINCT FROM f.payload, 'eventdatavalues', NULL),
        if(e.executiondate IS DISTINCT FROM f.executiondate, 'executiondate', NULL),
        if(e.lastupdated IS DISTINCT FROM f.lastupdated, 'lastupdated', NULL),
        if(e.status IS DISTINCT FROM f.status, 'status', NULL)) AS differing
    FROM event e JOIN logged f USING (event_id)
)
SELECT event_id, 'differs' AS issue, seq AS feed_seq, differing FROM compared WHERE differing <> ''
UNION ALL
SELECT event_id, 'missing_in_snapshot', seq, NULL FROM logged ANTI JOIN event USING (event_id)
UNION ALL
SELECT event_id, 'missing_in_feed', NULL, NULL FROM event ANTI JOIN logged USING (event_id)
       WHERE lastupdated >= '2024-01-01'

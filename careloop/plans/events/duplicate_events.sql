SELECT event_id, arg_min(event_id, seq) OVER copies AS kept_id, count(*) OVER copies AS group_size
FROM event
LEFT JOIN (SELECT event_id, list((element, value) ORDER BY element) AS content FROM event_cell GROUP BY ALL)
    USING (event_id)
WHERE is_live AND executiondate IS NOT NULL
WINDOW copies AS (PARTITION BY enrollment_id, stage_id, executiondate, content)
QUALIFY event_id <> kept_id

WITH reply AS (
    SELECT response_id, received_at, try_cast(body AS JSON) AS body FROM api_responses WHERE http_status IN (200, 201)
),
mention AS (
    SELECT *, true AS acknowledged,
           unnest(json_extract_string(body, '$.response.importSummaries[*].reference')) AS event_uid
    FROM reply
    UNION ALL
    SELECT *, false, unnest(json_extract_string(body, '$.events[*].event')) FROM reply
)
SELECT event_uid, count(DISTINCT response_id) FILTER (acknowledged) AS n_acknowledged,
       count(DISTINCT response_id) FILTER (NOT acknowledged) AS n_listed, min(received_at) AS first_seen,
       CASE WHEN event_uid IN (SELECT uid FROM tracker_events) THEN 'snapshot'
            WHEN event_uid IN (SELECT uid FROM event_changes) THEN 'feed' ELSE 'nowhere' END AS found_in
FROM mention
WHERE event_uid IS NOT NULL
GROUP BY event_uid

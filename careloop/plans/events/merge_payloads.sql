WITH request AS (
    SELECT DISTINCT programstageinstanceid AS event_id, request_id, try_cast(eventdatavalues AS JSON) AS sent
    FROM event_requests
    WHERE kind = 'MERGE' AND json_type(sent) = 'OBJECT' AND programstageinstanceid IN (SELECT event_id FROM event)
),
layer AS (
    SELECT event_id, request_id, unnest(json_keys(sent)) AS element, unnest(json_extract(sent, '$.*')) AS cell
           FROM request
    UNION ALL
    SELECT event_id, NULL, element, cell FROM event_cell SEMI JOIN request USING (event_id)
)
SELECT event_id, element, request_id, cell ->> 'value' AS value, cell ->> 'created' AS cell_created,
       cell ->> 'storedBy' AS stored_by
FROM layer
QUALIFY row_number() OVER (PARTITION BY event_id, element ORDER BY request_id DESC NULLS LAST) = 1

WITH winner AS (
    SELECT programstageinstanceid AS event_id, max(request_id) AS request_id,
           arg_max(eventdatavalues, request_id) AS sent
    FROM event_requests WHERE kind = 'REPLACE' AND json_type(try_cast(eventdatavalues AS JSON)) = 'OBJECT' GROUP BY ALL
)
SELECT event_id, request_id, len(json_keys(coalesce(sent, payload)))::INTEGER AS n_cells,
       json_extract_string(coalesce(sent, payload), '$.q362A7evMYt.value') AS result,
       json_extract_string(coalesce(sent, payload), '$.deSystolic1.value') AS systolic, status, lastupdated
FROM event LEFT JOIN winner USING (event_id)

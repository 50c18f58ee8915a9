SELECT event_id, element, value,
       try_cast(regexp_extract(cell ->> 'created', :date_text) AS TIMESTAMP) AS cell_created,
       try_cast(regexp_extract(cell ->> 'lastUpdated', :date_text) AS TIMESTAMP) AS cell_updated,
       CASE WHEN json_type(cell, '$.providedElsewhere') = 'BOOLEAN' THEN (cell ->> 'providedElsewhere') = 'true' END
           AS provided_elsewhere
FROM event_cell

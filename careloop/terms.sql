-- The terms that the plain SQL statements of all jobs share.
WITH
enrollment AS (
    SELECT programinstanceid AS enrollment_id, trackedentityinstanceid AS patient_id,
           organisationunitid AS org_unit_id, status, created
    FROM enrollments
),
patient AS (
    SELECT trackedentityinstanceid AS patient_id, uid AS patient_uid FROM patients
),
attribute AS (
    SELECT trackedentityinstanceid AS patient_id, trackedentityattributeid AS attribute_id, uid,
           value, created, lastupdated, storedby
    FROM attribute_values LEFT JOIN attribute_types USING (trackedentityattributeid)
),
status_row AS (SELECT * FROM attribute WHERE uid = 'fI1P3Mg1zOZ'),
list_row AS (SELECT * FROM attribute WHERE uid = 'rgeuEnAI0nj'),

-- Snapshot rows and distinct changes, under short names. A change is a row that has an op.
any_row AS (
    SELECT r.seq, op, old_status, changed_at, programstageinstanceid AS event_id, r.uid AS event_uid,
           programinstanceid AS enrollment_id, programstageid AS stage_id, s.uid AS stage_uid,
           organisationunitid AS org_unit_id, patient_id, r.status, duedate, executiondate, deleted,
           r.created, lastupdated, storedby, eventdatavalues AS payload,
           coalesce(s.uid = 'anb2cjLx3WM', false) AS is_visit,
           coalesce(s.uid = 'W7BCOaSquMd', false) AS is_call,
           coalesce(r.status IN ('SCHEDULE', 'OVERDUE'), false) AS is_open,
           coalesce(r.status IN ('ACTIVE', 'COMPLETED'), false) AS is_attended,
           coalesce(NOT deleted, false) AS is_live,
           json_keys(eventdatavalues) AS elements,
           len(json_keys(eventdatavalues))::INTEGER AS n_cells,
           json_extract_string(eventdatavalues, '$.q362A7evMYt.value') AS result,
           json_extract_string(eventdatavalues, '$.MZkqsWH2KSe.value') AS reason,
           json_extract_string(eventdatavalues, '$.deSystolic1.value') AS systolic,
           json_extract_string(eventdatavalues, '$.deDiastolc1.value') AS diastolic,
           list_contains(json_keys(eventdatavalues), 'XMtcYl6Y3Jp') AS has_stamp,
           json_extract_string(eventdatavalues, '$.XMtcYl6Y3Jp.value') AS stamp,
           try_cast(regexp_extract(stamp, :date_text) AS TIMESTAMP)::DATE AS stamp_day,
           CASE WHEN result IN ('AGREE_TO_VISIT', 'REMIND_TO_CALL', 'REMOVE_FROM_OVERDUE') THEN result
                ELSE 'OTHER' END AS result_group,
           CASE WHEN result IS DISTINCT FROM 'REMOVE_FROM_OVERDUE' THEN NULL
                WHEN reason = 'DIED' THEN 'DIED'
                WHEN reason IN ('MOVED', 'TRANSFERRED_TO_ANOTHER_FACILITY', 'TRANSFERRED_TO_PRIVATE_PRACTITIONER')
                THEN 'TRANSFER' END AS implied_status
    FROM (SELECT * FROM tracker_events UNION ALL BY NAME SELECT DISTINCT * FROM event_changes) r
    LEFT JOIN program_stages s USING (programstageid)
    LEFT JOIN enrollment e ON e.enrollment_id = r.programinstanceid
),
any_cell AS (
    SELECT op, seq, event_id, element, cell, json_extract_string(cell, '$.value') AS value
    FROM (SELECT op, seq, event_id, unnest(elements) AS element, unnest(json_extract(payload, '$.*')) AS cell
          FROM any_row)
),
event AS (SELECT * FROM any_row WHERE op IS NULL),
event_cell AS (SELECT * FROM any_cell WHERE op IS NULL),
visit AS (SELECT * FROM event WHERE is_visit),
call AS (SELECT * FROM event WHERE is_call),
change AS (SELECT * FROM any_row WHERE op IS NOT NULL),
recent_change AS (SELECT * FROM change WHERE changed_at >= '2024-12-10'),
merged_event AS (
    SELECT * FROM recent_change QUALIFY seq = max(seq) OVER (PARTITION BY event_id)
    UNION ALL
    SELECT * FROM event ANTI JOIN recent_change USING (event_id)
),

-- Attribution in the snapshot.
gap AS (
    SELECT event_id AS visit_id, enrollment_id, executiondate AS visit_at,
           (SELECT max(p.executiondate) FROM visit p
            WHERE p.enrollment_id = v.enrollment_id AND p.executiondate < v.executiondate) AS previous_at
    FROM visit v WHERE is_attended
),
gap_call AS (
    SELECT g.*, c.event_id AS call_id, c.executiondate AS call_at, c.result, c.created, c.lastupdated
    FROM gap g JOIN call c
      ON c.enrollment_id = g.enrollment_id AND c.executiondate >= previous_at AND c.executiondate < visit_at
),
credit AS (
    SELECT * FROM gap_call
    QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY date_trunc('month', call_at) DESC, call_at, call_id) = 1
),
enriched_cell AS (
    SELECT *, json_extract_string(cell, '$.value') AS value
    FROM (
        SELECT visit_id, element, cell, 'visit' AS origin, 1 AS layer FROM credit JOIN event_cell ON event_id = visit_id
        UNION ALL
        SELECT visit_id, element, cell, 'call', 2 FROM credit JOIN event_cell ON event_id = call_id
        UNION ALL
        SELECT visit_id, 'XMtcYl6Y3Jp',
               json_object('value', replace(call_at::VARCHAR, ' ', 'T'), 'created', replace(created::VARCHAR, ' ', 'T'),
                           'lastUpdated', replace(lastupdated::VARCHAR, ' ', 'T'), 'providedElsewhere', false),
               'stamp', 3
        FROM credit
    )
    QUALIFY layer = max(layer) OVER (PARTITION BY visit_id, element)
),
targeted_call AS (
    SELECT c.*, v.event_id AS visit_id, v.duedate AS visit_due, v.has_stamp AS visit_has_stamp,
           v.stamp AS visit_stamp, v.stamp_day AS visit_stamp_day
    FROM call c JOIN visit v
      ON v.enrollment_id = c.enrollment_id AND v.is_live AND v.status = 'SCHEDULE'
     AND v.duedate::DATE < c.executiondate::DATE
    QUALIFY row_number() OVER (PARTITION BY c.event_id ORDER BY v.duedate DESC, v.event_id DESC) = 1
),
-- Each visit's calls, applied one after the other under the monthly replacement rule.
judged_call AS (
    WITH RECURSIVE
    numbered AS (SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY seq) AS n FROM targeted_call),
    state(visit_id, n, wrote, holds, held_day) AS (
        SELECT DISTINCT visit_id, 0::BIGINT, false, visit_has_stamp, visit_stamp_day FROM numbered
        UNION ALL
        SELECT c.visit_id, c.n,
               NOT holds OR coalesce(executiondate::DATE < held_day OR executiondate::DATE > last_day(held_day), false)
                   AS writes,
               true, if(writes, executiondate::DATE, held_day)
        FROM state s JOIN numbered c ON c.visit_id = s.visit_id AND c.n = s.n + 1
    )
    SELECT numbered.*, wrote FROM numbered JOIN state USING (visit_id, n)
),
reported_status AS (
    SELECT patient_id, arg_max(event_id, seq) AS call_id, arg_max(implied_status, seq) AS implied_status
    FROM call WHERE implied_status IS NOT NULL GROUP BY patient_id
),

-- The working list.
appointment AS (
    SELECT enrollment_id, count(*) AS n_open, max(duedate) AS max_duedate FROM event WHERE is_open GROUP BY ALL
),
due_enrollment AS (
    SELECT * FROM enrollment JOIN appointment USING (enrollment_id) WHERE max_duedate < '2024-12-10 02:00'
),
list_change AS (
    SELECT seq, patient_id, enrollment_id, changed_at,
           CASE WHEN op = 'I' AND is_call THEN 'CALLED'
                WHEN op = 'I' AND is_visit AND status = 'SCHEDULE' THEN 'UPCOMING_VISIT'
                WHEN op = 'U' AND status = 'OVERDUE'
                    AND old_status <> 'OVERDUE' THEN 'OVERDUE_PENDING_CALL' END AS value
    FROM change WHERE value IS NOT NULL AND patient_id IS NOT NULL
),
attribute_write AS (
    SELECT patient_id, trackedentityattributeid AS attribute_id, attribute_uid,
           arg_min_null(value, write_id) AS first_value, arg_min_null(created, write_id) AS first_created,
           arg_max_null(value, write_id) AS last_value, arg_max(written_at, write_id) AS written_at
    FROM attribute_writes
    JOIN enrollment ON enrollment_id = programinstanceid AND patient_id IS NOT NULL
    JOIN attribute_types ON uid = attribute_uid
    GROUP BY ALL
),

-- Posted documents.
document AS (
    SELECT doc_id, doc, s.uid AS stage_uid, s.programstageid AS stage_id, o.organisationunitid AS org_unit_id,
           (SELECT e.enrollment_id FROM enrollment e WHERE e.patient_id = p.patient_id AND e.status = 'ACTIVE'
            ORDER BY e.created DESC NULLS LAST, e.enrollment_id DESC LIMIT 1) AS enrollment_id,
           patient_id, doc ->> 'status' AS status,
           try_cast(regexp_extract(doc ->> 'eventDate', :date_text) AS TIMESTAMP) AS executiondate,
           try_cast(regexp_extract(doc ->> 'dueDate', :date_text) AS TIMESTAMP) AS duedate
    FROM (SELECT DISTINCT doc_id, try_cast(body AS JSON) AS doc FROM event_documents)
    LEFT JOIN program_stages s ON s.uid = (doc ->> 'programStage')
    LEFT JOIN patient p ON patient_uid = (doc ->> 'trackedEntityInstance')
    LEFT JOIN org_units o ON o.uid = (doc ->> 'orgUnit')
),
judged_document AS (
    SELECT *, CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'invalid_json'
                   WHEN stage_id IS NULL THEN 'unknown_stage'
                   WHEN patient_id IS NULL THEN 'unknown_patient'
                   WHEN org_unit_id IS NULL THEN 'unknown_org_unit'
                   WHEN enrollment_id IS NULL THEN 'no_active_enrollment'
                   WHEN (doc ->> 'eventDate') IS NOT NULL AND executiondate IS NULL
                     OR (doc ->> 'dueDate') IS NOT NULL AND duedate IS NULL THEN 'bad_date' END AS error
    FROM document
),
document_cell AS (
    SELECT doc_id, entry ->> 'dataElement' AS element, arg_max_null(entry ->> 'value', place) AS value
    FROM (SELECT doc_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
          FROM (SELECT doc_id, json_extract(doc, '$.dataValues[*]') AS entries FROM document))
    WHERE element IS NOT NULL GROUP BY ALL
)

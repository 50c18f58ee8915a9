WITH targeted AS (
    SELECT doc_id, d.executiondate AS first_call_at, v.*
    FROM judged_document d JOIN visit v
      ON v.enrollment_id = d.enrollment_id AND is_live AND v.status = 'SCHEDULE'
          AND v.duedate::DATE < d.executiondate::DATE
    WHERE error IS NULL AND d.stage_uid = 'W7BCOaSquMd'
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY v.duedate DESC, event_id DESC) = 1
)
SELECT event_id AS visit_id, event_uid AS visit_uid, t.doc_id, first_call_at,
       if(sent_result.element IS NULL, result, sent_result.value) AS result,
       if(sent_reason.element IS NULL, reason, sent_reason.value) AS reason
FROM targeted t
LEFT JOIN document_cell sent_result ON sent_result.doc_id = t.doc_id AND sent_result.element = 'q362A7evMYt'
LEFT JOIN document_cell sent_reason ON sent_reason.doc_id = t.doc_id AND sent_reason.element = 'MZkqsWH2KSe'
WHERE NOT has_stamp
QUALIFY t.doc_id = min(t.doc_id) OVER (PARTITION BY event_id)

WITH posted AS (
    SELECT *, row_number() OVER (ORDER BY received_at NULLS FIRST, doc_id) AS n,
           stage_uid = 'W7BCOaSquMd' AS is_call, stage_uid = 'anb2cjLx3WM' AND status = 'SCHEDULE' AS is_booking
    FROM judged_document JOIN (SELECT DISTINCT doc_id, received_at FROM event_documents) USING (doc_id)
    WHERE error IS NULL
),
booking AS (
    SELECT enrollment_id, duedate, 0 AS n, event_id AS visit_id, NULL AS visit_doc_id, has_stamp
    FROM visit WHERE is_live AND status = 'SCHEDULE'
    UNION ALL
    SELECT enrollment_id, duedate, n, NULL, doc_id,
           doc_id IN (SELECT doc_id FROM document_cell WHERE element = 'XMtcYl6Y3Jp')
    FROM posted WHERE is_booking
),
targeted AS (
    SELECT doc_id, c.n, visit_id, visit_doc_id, has_stamp
    FROM posted c JOIN booking b
      ON c.is_call AND b.enrollment_id = c.enrollment_id AND b.n < c.n AND b.duedate::DATE < c.executiondate::DATE
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY b.duedate DESC, b.n DESC, visit_id DESC) = 1
),
stamping AS (
    SELECT * FROM targeted WHERE NOT has_stamp QUALIFY n = min(n) OVER (PARTITION BY visit_id, visit_doc_id)
),
reported AS (
    SELECT patient_id, arg_max(if(reason.value = 'DIED', 'DIED', 'TRANSFER'), n) AS value
    FROM posted JOIN document_cell result USING (doc_id) JOIN document_cell reason USING (doc_id)
    WHERE is_call AND result.element = 'q362A7evMYt' AND result.value = 'REMOVE_FROM_OVERDUE'
      AND reason.element = 'MZkqsWH2KSe'
      AND reason.value IN ('DIED', 'MOVED', 'TRANSFERRED_TO_ANOTHER_FACILITY', 'TRANSFERRED_TO_PRIVATE_PRACTITIONER')
    GROUP BY ALL
),
listed AS (
    SELECT patient_id, arg_max(if(is_call, 'CALLED', 'UPCOMING_VISIT'), n) AS value
    FROM posted WHERE is_call OR is_booking GROUP BY ALL
)
SELECT doc_id, patient_id,
       if(status_row.attribute_id IS NULL, NULL, coalesce(reported.value, status_row.value)) AS patient_status,
       coalesce(listed.value, list_row.value) AS list_value, visit_id, visit_doc_id
FROM posted
LEFT JOIN stamping USING (doc_id)
LEFT JOIN status_row USING (patient_id) LEFT JOIN reported USING (patient_id)
LEFT JOIN list_row USING (patient_id) LEFT JOIN listed USING (patient_id)

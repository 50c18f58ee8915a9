SELECT event_id AS visit_id, enrollment_id, org_unit_id, status, duedate::DATE AS due_day,
       executiondate::DATE AS visit_day, date_trunc('month', executiondate)::DATE AS visit_month,
       try_cast(regexp_extract(systolic, '^[0-9]{2,3}$') AS INTEGER) AS systolic,
       try_cast(regexp_extract(diastolic, '^[0-9]{2,3}$') AS INTEGER) AS diastolic, has_stamp, stamp_day
FROM visit
WHERE is_live AND (is_open OR is_attended)

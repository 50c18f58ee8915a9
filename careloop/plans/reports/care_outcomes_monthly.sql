WITH month AS (
    SELECT unnest(generate_series(DATE '2023-06-01', DATE '2024-11-01', INTERVAL 1 MONTH))::DATE AS report_month
),
latest AS (
    SELECT *, date_diff('month', executiondate, report_month) AS months_ago
    FROM month JOIN visit ON executiondate < report_month + INTERVAL 1 MONTH
    WHERE is_live AND is_attended AND patient_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY report_month, patient_id ORDER BY executiondate DESC, event_id DESC) = 1
),
judged AS (
    SELECT report_month, org_unit_id,
           CASE WHEN EXISTS (SELECT 1 FROM call c
                             WHERE c.is_live AND c.implied_status IS NOT NULL AND c.patient_id = v.patient_id
                               AND c.executiondate > v.executiondate
                               AND c.executiondate < report_month + INTERVAL 1 MONTH) THEN 'removed'
                WHEN months_ago >= 12 THEN 'lost'
                WHEN months_ago >= 3 THEN 'missed'
                WHEN regexp_full_match(systolic || '/' || diastolic, '[0-9]{2,3}/[0-9]{2,3}') IS NOT TRUE THEN 'no_reading'
                WHEN systolic::INTEGER < 140 AND diastolic::INTEGER < 90 THEN 'controlled'
                ELSE 'uncontrolled' END AS outcome
    FROM latest v
)
SELECT report_month, org_unit_id, outcome, count(*) AS n_patients,
       count(*) / sum(count(*)) OVER (PARTITION BY report_month, org_unit_id) AS share
FROM judged GROUP BY report_month, org_unit_id, outcome

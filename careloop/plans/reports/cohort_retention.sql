WITH attendance AS (
    SELECT DISTINCT patient_id, date_trunc('month', executiondate)::DATE AS month
    FROM visit WHERE is_live AND is_attended AND patient_id IS NOT NULL AND executiondate < '2024-12-01'
),
followed AS (
    SELECT *, unnest(range(cohort_month, DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month
    FROM (SELECT patient_id, min(month) AS cohort_month FROM attendance GROUP BY ALL)
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since, count(*) AS n_cohort,
       count(a.patient_id) AS n_attending, count(a.patient_id) / count(*) AS share
FROM followed LEFT JOIN attendance a USING (patient_id, month)
GROUP BY ALL

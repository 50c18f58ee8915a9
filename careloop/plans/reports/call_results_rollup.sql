SELECT CASE grouping(org_unit_id, call_month) WHEN 0 THEN 'unit_month' WHEN 1 THEN 'unit' WHEN 2 THEN 'month'
       ELSE 'total' END AS grain,
       org_unit_id, call_month, count(*) AS n_calls, count(DISTINCT patient_id) AS n_patients,
       count(*) FILTER (result = 'AGREE_TO_VISIT') AS n_agree, count(*) FILTER (result = 'REMIND_TO_CALL') AS n_remind,
       count(*) FILTER (result = 'REMOVE_FROM_OVERDUE') AS n_remove, count(*) FILTER (result_group = 'OTHER') AS n_other
FROM (SELECT *, date_trunc('month', executiondate)::DATE AS call_month FROM call WHERE is_live
    AND executiondate IS NOT NULL)
GROUP BY CUBE (org_unit_id, call_month)
HAVING count(*) > 0

SELECT org_unit_id, executiondate::DATE AS call_day, count(*) AS n_calls,
       count(*) FILTER (result = 'AGREE_TO_VISIT') AS n_agree, count(*) FILTER (result = 'REMIND_TO_CALL') AS n_remind,
       count(*) FILTER (result = 'REMOVE_FROM_OVERDUE') AS n_remove,
       count(*) FILTER (changed_at::DATE > executiondate::DATE) AS n_late
FROM change
WHERE is_call AND op = 'I'
GROUP BY org_unit_id, call_day

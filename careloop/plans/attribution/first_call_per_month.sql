SELECT visit_id, date_trunc('month', call_at)::DATE AS call_month, call_id, call_at, result,
       count(*) OVER (PARTITION BY visit_id, call_month) AS n_calls,
       call_month = max(call_month) OVER (PARTITION BY visit_id) AS is_latest
FROM gap_call
QUALIFY row_number() OVER (PARTITION BY visit_id, call_month ORDER BY call_at, call_id) = 1

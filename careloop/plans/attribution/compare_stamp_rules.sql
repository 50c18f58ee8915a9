SELECT visit_id, count(*) AS n_calls, arg_min(event_id, seq) AS first_arrival_id,
       arg_max(event_id, seq) FILTER (wrote) AS monthly_rule_id,
       first(event_id ORDER BY date_trunc('month', executiondate) DESC, executiondate, event_id) AS time_order_id,
       first_arrival_id = monthly_rule_id AND monthly_rule_id = time_order_id AS all_agree
FROM judged_call
WHERE NOT visit_has_stamp
GROUP BY visit_id

WITH new_gap AS (
    SELECT event_id AS visit_id, enrollment_id, executiondate AS visit_at,
           (SELECT max(p.executiondate) FROM merged_event p
            WHERE p.is_visit AND p.enrollment_id = v.enrollment_id AND p.executiondate < v.executiondate) AS previous_at
    FROM merged_event v WHERE is_visit AND is_attended
),
new_credit AS (
    SELECT visit_id, first(event_id ORDER BY date_trunc('month', executiondate) DESC, executiondate, event_id)
           AS new_call_id
    FROM new_gap JOIN merged_event USING (enrollment_id)
    WHERE is_call AND executiondate >= previous_at AND executiondate < visit_at GROUP BY ALL
)
SELECT visit_id, call_id AS old_call_id, new_call_id, visit_id IN (SELECT event_id FROM recent_change) AS visit_changed
FROM credit FULL JOIN new_credit USING (visit_id)
WHERE call_id IS DISTINCT FROM new_call_id

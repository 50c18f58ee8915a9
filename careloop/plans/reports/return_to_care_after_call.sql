WITH first_call AS (
    SELECT *, date_trunc('month', executiondate)::DATE AS call_month FROM call WHERE is_live
           AND executiondate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY enrollment_id, call_month ORDER BY executiondate, event_id) = 1
),
followed AS (
    SELECT *, (SELECT min(v.executiondate) FROM visit v
               WHERE v.enrollment_id = c.enrollment_id AND v.is_live AND v.is_attended
                 AND v.executiondate > c.executiondate AND v.executiondate <= c.executiondate + INTERVAL 360 HOUR)
                     AS returned_at
    FROM first_call c WHERE executiondate < '2024-11-25'
)
SELECT call_month, result_group, count(*) AS n_calls, count(returned_at) AS n_returned,
       count(returned_at) / count(*) AS return_rate, avg(returned_at::DATE - executiondate::DATE) AS mean_days
FROM followed
GROUP BY ALL

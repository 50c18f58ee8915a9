WITH observed AS (SELECT * FROM event WHERE is_live AND executiondate < '2024-12-10'),
followed AS (
    SELECT *, (SELECT min(v.executiondate) FROM observed v
               WHERE v.enrollment_id = c.enrollment_id AND v.is_visit AND v.is_attended
                 AND v.executiondate > c.executiondate) AS returned_at
    FROM observed c WHERE is_call
),
ending AS (
    SELECT result_group, (coalesce(returned_at::DATE, DATE '2024-12-10') - executiondate::DATE)::INTEGER
           AS duration_days,
           count(returned_at) AS n_returned, count(*) - count(returned_at) AS n_censored
    FROM followed GROUP BY ALL
),
at_risk AS (
    SELECT *, (sum(n_returned + n_censored) OVER (PARTITION BY result_group ORDER BY duration_days DESC))::BIGINT
           AS n_at_risk
    FROM ending
)
SELECT result_group, duration_days, n_at_risk, n_returned, n_censored,
       product(1 - n_returned / n_at_risk) OVER (PARTITION BY result_group ORDER BY duration_days) AS still_away
FROM at_risk

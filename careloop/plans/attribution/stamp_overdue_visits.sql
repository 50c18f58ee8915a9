SELECT visit_id, c.enrollment_id, c.event_id AS call_id, c.executiondate AS first_call_at,
       c.created AS stamp_created, c.lastupdated AS stamp_updated, v.n_cells + (NOT v.has_stamp)::INTEGER AS n_cells
FROM judged_call c JOIN visit v ON v.event_id = visit_id
WHERE wrote
QUALIFY c.seq = max(c.seq) OVER (PARTITION BY visit_id)

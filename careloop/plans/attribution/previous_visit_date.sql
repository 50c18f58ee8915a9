SELECT *, (visit_at::DATE - previous_at::DATE)::INTEGER AS gap_days FROM gap

SELECT visit_id, call_id, previous_at, call_at, visit_at, result, created AS call_created, lastupdated AS call_updated
FROM gap_call

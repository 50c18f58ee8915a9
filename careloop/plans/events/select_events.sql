SELECT event_id, enrollment_id, org_unit_id, status, duedate, executiondate FROM visit WHERE is_open AND is_live

SELECT event_id, rule, org_unit_id
FROM (
    SELECT *, unnest([
        if(patient_id IS NULL, 'no_patient', NULL),
        if(status IS NULL, 'no_status', NULL),
        if(is_open AND duedate IS NULL, 'open_without_due', NULL),
        if(is_attended AND executiondate IS NULL, 'attended_undated', NULL),
        if(executiondate > lastupdated, 'future_time', NULL),
        if(is_call AND result_group = 'OTHER', 'bad_result', NULL),
        if(is_call AND result = 'REMOVE_FROM_OVERDUE' AND reason IS NULL, 'removal_without_reason', NULL),
        if(has_stamp AND stamp_day IS NULL, 'bad_stamp', NULL)
    ]) AS rule
    FROM event
)
WHERE rule IS NOT NULL

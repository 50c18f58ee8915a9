SELECT 'tracker_events' AS table_name, count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM tracker_events WHERE COLUMNS(*) IS NOT NULL) AS n_with_null,
       count(*) FILTER (programinstanceid NOT IN (SELECT programinstanceid FROM enrollments)
                        OR programstageid NOT IN (SELECT programstageid FROM program_stages)) AS n_dangling,
       (SELECT count(*) FROM event_cell) AS n_cells
FROM tracker_events
UNION ALL
SELECT 'enrollments', count(*), count(*) - (SELECT count(*) FROM enrollments WHERE COLUMNS(*) IS NOT NULL),
       count(patient_id) FILTER (patient_id NOT IN (SELECT patient_id FROM patient)), 0
FROM enrollment
UNION ALL
SELECT 'attribute_values', count(*), count(*) - (SELECT count(*) FROM attribute_values WHERE COLUMNS(*) IS NOT NULL),
       count(*) FILTER (uid IS NULL OR patient_id NOT IN (SELECT patient_id FROM patient)), 0
FROM attribute
UNION ALL
SELECT 'patients', count(*), count(*) - (SELECT count(*) FROM patients WHERE COLUMNS(*) IS NOT NULL), 0, 0
FROM patients
UNION ALL
SELECT 'program_stages', count(*), count(*) - (SELECT count(*) FROM program_stages WHERE COLUMNS(*) IS NOT NULL), 0, 0
FROM program_stages
UNION ALL
SELECT 'attribute_types', count(*), count(*) - (SELECT count(*) FROM attribute_types WHERE COLUMNS(*) IS NOT NULL), 0, 0
FROM attribute_types

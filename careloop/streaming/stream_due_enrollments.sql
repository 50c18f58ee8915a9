SELECT enrollment_id, max(duedate) AS max_duedate, count(*) AS n_open
FROM (SELECT * FROM change QUALIFY seq = max(seq) OVER (PARTITION BY event_id))
WHERE is_open
GROUP BY enrollment_id
HAVING max(duedate) < (SELECT max(changed_at) FROM event_changes) + INTERVAL 2 HOUR

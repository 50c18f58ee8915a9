WITH RECURSIVE reach(unit, above) AS (
    SELECT organisationunitid, organisationunitid FROM org_units
    UNION
    SELECT unit, parentid FROM reach JOIN org_units ON organisationunitid = above
    WHERE parentid IN (SELECT organisationunitid FROM org_units)
),
enrolled AS (
    SELECT org_unit_id AS unit, enrollment_id IN (SELECT enrollment_id FROM due_enrollment) AS due
    FROM enrollment WHERE status = 'ACTIVE'
)
SELECT r.above AS org_unit_id, (SELECT count(*) - 1 FROM reach up WHERE up.unit = r.above)::INTEGER AS depth,
       count(*) FILTER (due AND unit = r.above) AS n_own_due, count(due) AS n_active, count(*) FILTER (due) AS n_due
FROM reach r LEFT JOIN enrolled USING (unit)
GROUP BY r.above

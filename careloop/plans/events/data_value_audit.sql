WITH compared AS (
    SELECT seq, event_id, changed_at, lag(seq) OVER (PARTITION BY event_id ORDER BY seq) AS previous_seq
    FROM change QUALIFY previous_seq IS NOT NULL OR op = 'I'
),
cell AS (SELECT seq AS cell_seq, element, value FROM any_cell WHERE op IS NOT NULL),
old_cell AS (SELECT * FROM compared JOIN cell ON cell_seq = previous_seq),
new_cell AS (SELECT * FROM compared JOIN cell ON cell_seq = seq)
SELECT seq, element, event_id, changed_at,
       CASE WHEN o.cell_seq IS NULL THEN 'added' WHEN n.cell_seq IS NULL THEN 'removed' ELSE 'changed' END AS kind,
       o.value AS old_value, n.value AS new_value
FROM old_cell o FULL JOIN new_cell n USING (seq, element, event_id, changed_at)
WHERE kind <> 'changed' OR o.value IS DISTINCT FROM n.value

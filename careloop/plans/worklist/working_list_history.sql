WITH marked AS (
    SELECT *, value IS DISTINCT FROM lag(value) OVER (PARTITION BY patient_id ORDER BY seq) AS opens FROM list_change
),
spell AS (
    SELECT patient_id, spell_no, value, arg_min(changed_at, seq) AS valid_from, count(*) AS n_changes
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY patient_id ORDER BY seq) AS spell_no FROM marked)
    GROUP BY ALL
)
SELECT patient_id, spell_no, value, valid_from, lead(valid_from) OVER in_order AS valid_to,
       lead(value) OVER in_order AS next_value, n_changes
FROM spell
WINDOW in_order AS (PARTITION BY patient_id ORDER BY spell_no)

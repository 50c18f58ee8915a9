WITH reading AS (
    SELECT patient_id, executiondate AS read_at, date_trunc('quarter', executiondate)::DATE AS quarter_start,
           try_cast(systolic AS INTEGER) AS upper, try_cast(diastolic AS INTEGER) AS lower
    FROM visit
    WHERE is_live AND is_attended AND executiondate IS NOT NULL AND patient_id IS NOT NULL
      AND regexp_full_match(systolic, '[0-9]{2,3}') AND regexp_full_match(diastolic, '[0-9]{2,3}')
    QUALIFY row_number() OVER (PARTITION BY patient_id, quarter_start ORDER BY executiondate DESC, event_id DESC) = 1
),
labelled AS (
    SELECT *, EXISTS (SELECT 1 FROM call c WHERE c.patient_id = r.patient_id AND is_live
                      AND executiondate < read_at AND executiondate >= read_at - INTERVAL 720 HOUR) AS was_called
    FROM reading r
)
SELECT quarter_start, was_called, count(*) AS n_patients, count(*) FILTER (upper < 140 AND lower < 90) AS n_controlled,
       avg(upper) AS mean_systolic
FROM labelled
GROUP BY ALL

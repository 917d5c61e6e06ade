WITH days AS (
    SELECT *, ajcc_stage IS DISTINCT FROM lag(ajcc_stage) OVER (PARTITION BY patient_id ORDER BY note_date) AS starts
    FROM ${staged_dates}
), numbered AS (
    SELECT *, (sum(starts::int) OVER (PARTITION BY patient_id ORDER BY note_date))::int AS period_no FROM days
)
SELECT patient_id, period_no, ajcc_stage, min(note_date) AS valid_from,
       lead(min(note_date)) OVER (PARTITION BY patient_id ORDER BY period_no) AS valid_to, count(*) AS note_days
FROM numbered
GROUP BY patient_id, period_no, ajcc_stage

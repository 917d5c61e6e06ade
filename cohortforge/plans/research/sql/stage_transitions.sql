WITH moves AS (
    SELECT patient_id, ajcc_stage AS from_stage, lead(ajcc_stage) OVER dates AS to_stage,
           lead(note_date) OVER dates - note_date AS gap
    FROM ${staged_dates}
    WINDOW dates AS (PARTITION BY patient_id ORDER BY note_date)
)
SELECT from_stage, to_stage, count(*) AS transitions, count(DISTINCT patient_id) AS patients, avg(gap) AS mean_days,
       count(*) / sum(count(*)) OVER (PARTITION BY from_stage) AS share
FROM moves
WHERE to_stage IS NOT NULL
GROUP BY from_stage, to_stage

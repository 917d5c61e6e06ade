WITH days AS (
    SELECT *, lag(note_date) OVER (PARTITION BY patient_id, treatment ORDER BY note_date) AS date_before,
           coalesce(note_date - date_before > 120, true)
              AS starts
    FROM (SELECT DISTINCT patient_id, note_date, lower(trim(unnest(treatments), ' ')) AS treatment
          FROM ${dated_extractions})
    WHERE treatment <> ''
), placed AS (
    SELECT *, max(note_date) FILTER (starts) OVER (PARTITION BY patient_id, treatment ORDER BY note_date) AS start_date
    FROM days
)
SELECT patient_id, treatment, start_date, max(note_date) AS end_date, count(*) AS note_days,
       (dense_rank() OVER (PARTITION BY patient_id ORDER BY start_date))::int AS line_no
FROM placed
GROUP BY patient_id, treatment, start_date

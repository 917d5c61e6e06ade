WITH states AS (
    SELECT *, row_number() OVER runs = 1 AS is_new, lag(ajcc_stage) OVER runs AS stage_before
    FROM ${patient_states}
    WINDOW runs AS (PARTITION BY patient_id ORDER BY run_at)
)
SELECT run_at, ajcc_stage, count(*) AS patients, count(*) FILTER (is_new) AS new_patients,
       count(*) FILTER (NOT is_new AND ajcc_stage IS DISTINCT FROM stage_before) AS restaged_patients
FROM states
GROUP BY ALL

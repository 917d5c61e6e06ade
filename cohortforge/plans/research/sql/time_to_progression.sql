WITH staged AS ${staged_dates}, starts AS (
    SELECT patient_id, min(note_date) AS first_date, arg_min(ajcc_stage, note_date) AS first_stage,
           arg_min(stage_rank, note_date) AS first_rank, max(note_date) AS last_date
    FROM staged
    GROUP BY patient_id
), moves AS (
    SELECT patient_id, min(note_date) AS progressed_on, arg_min(ajcc_stage, note_date) AS new_stage
    FROM staged JOIN starts USING (patient_id)
    WHERE stage_rank > first_rank
    GROUP BY patient_id
), given AS (
    SELECT patient_id, list(DISTINCT treatment ORDER BY treatment) AS treatments
    FROM (SELECT patient_id, note_date, lower(trim(unnest(treatments), ' ')) AS treatment
          FROM ${dated_extractions} WHERE stage_rank IS NOT NULL)
    LEFT JOIN moves USING (patient_id)
    WHERE treatment <> '' AND (progressed_on IS NULL OR note_date < progressed_on)
    GROUP BY patient_id
)
SELECT patient_id, first_date, first_stage, progressed_on, new_stage,
       (coalesce(progressed_on, last_date) - first_date)::int AS days_followed,
       coalesce(treatments, []) AS prior_treatments
FROM starts LEFT JOIN moves USING (patient_id) LEFT JOIN given USING (patient_id)

-- The highest accepted stage of each patient and note date.
SELECT patient_id, note_date, arg_max(ajcc_stage, stage_rank) AS ajcc_stage, max(stage_rank) AS stage_rank
FROM ${dated_extractions}
WHERE stage_rank IS NOT NULL
GROUP BY ALL

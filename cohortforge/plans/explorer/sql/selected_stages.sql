-- The stages of the selections 'all' and 'advanced'.
SELECT DISTINCT 'all' AS selection, ajcc_stage
FROM note_extractions
WHERE patient_id IS NOT NULL AND ajcc_stage IS NOT NULL
UNION ALL
SELECT 'advanced', unnest(['III', 'IIIA', 'IIIB', 'IV'])

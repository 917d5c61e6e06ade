-- The extractions with a patient and the earliest date of their note. Only accepted stages have a rank.
SELECT *, list_position(['I', 'II', 'IIA', 'IIB', 'III', 'IIIA', 'IIIB', 'IV'], ajcc_stage) AS stage_rank
FROM note_extractions
JOIN (SELECT note_id, min(note_date) AS note_date FROM raw_clinical_notes GROUP BY note_id) USING (note_id)
WHERE patient_id IS NOT NULL AND note_date IS NOT NULL

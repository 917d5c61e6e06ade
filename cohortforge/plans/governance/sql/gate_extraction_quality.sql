WITH counted AS (
    SELECT *, count(note_id) OVER (PARTITION BY note_id) AS copies FROM note_extractions
)
SELECT note_id, patient_id, ajcc_stage, extracted_at,
       [reason FOR reason IN [
           if(note_id IS NULL, 'null_note_id', NULL),
           if(copies > 1, 'repeated_note_id', NULL),
           if(patient_id IS NULL, 'null_patient_id', NULL),
           if(ajcc_stage NOT IN ('I', 'II', 'IIA', 'IIB', 'III', 'IIIA', 'IIIB', 'IV'), 'bad_stage', NULL)
       ] IF reason IS NOT NULL] AS reasons,
       reasons = [] AS passed
FROM counted

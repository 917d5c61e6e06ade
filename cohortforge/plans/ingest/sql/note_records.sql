-- The records of the note files, good and bad.
SELECT file_path, arrived_at, fields[1] AS note_id, fields[2] AS patient_id,
       if(regexp_full_match(fields[3], '\d{4}-\d\d-\d\d'), try_cast(fields[3] AS date), NULL) AS note_date,
       fields[4] AS note_text,
       len(fields) = 4 AND (fields[3] IS NULL OR note_date IS NOT NULL) AS is_good
FROM ${csv_fields}
WHERE collection = 'notes'

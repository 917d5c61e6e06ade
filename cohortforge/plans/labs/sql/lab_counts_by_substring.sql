SELECT patient_id, count(*) AS lab_count
FROM ${staged_labs} SEMI JOIN note_extractions USING (patient_id)
WHERE contains(lower(test_name), 'psa')
GROUP BY ALL

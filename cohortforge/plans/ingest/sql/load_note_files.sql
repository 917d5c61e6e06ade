SELECT note_id, patient_id, note_date, note_text, TIMESTAMP '2026-02-01' AS _loaded_at, 'run-1' AS _run_id
FROM ${note_records}
WHERE is_good

SELECT note_id, patient_id, note_date, primary_site, ajcc_stage, tnm_stage, file_path AS _file
FROM ${note_records} LEFT JOIN ${rule_fields} USING (note_text)
WHERE is_good AND note_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY note_id ORDER BY arrived_at DESC, file_path DESC, note_date DESC, patient_id DESC, note_text DESC
) = 1

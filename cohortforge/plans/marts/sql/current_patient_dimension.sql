SELECT patient_id, note_id, primary_site, ajcc_stage, tnm_stage
FROM note_extractions
WHERE patient_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY patient_id
    ORDER BY note_id DESC, extracted_at DESC, primary_site DESC, ajcc_stage DESC, tnm_stage DESC
) = 1

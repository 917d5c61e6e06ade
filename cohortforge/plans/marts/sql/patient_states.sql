-- Every patient's state after every run from their first on.
SELECT run_at, patient_id, primary_site, ajcc_stage, tnm_stage
FROM (SELECT DISTINCT extracted_at AS run_at FROM note_extractions)
JOIN note_extractions ON extracted_at <= run_at
WHERE patient_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY run_at, patient_id
    ORDER BY note_id DESC, extracted_at DESC, primary_site DESC, ajcc_stage DESC, tnm_stage DESC
) = 1

SELECT note_id, patient_id, primary_site, ajcc_stage, tnm_stage
FROM raw_clinical_notes LEFT JOIN ${rule_fields} USING (note_text)

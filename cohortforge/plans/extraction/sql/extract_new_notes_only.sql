SELECT DISTINCT note_id, patient_id, is_parsed, primary_site, ajcc_stage, tnm_stage
FROM ${refresh_note_extractions}
SEMI JOIN model_replies USING (note_id)
ANTI JOIN note_extractions USING (note_id)

SELECT note_id, patient_id,
       'You are a cancer registry abstractor. From the clinical note, return ONLY valid JSON with keys: '
       || 'primary_site (string), histology (string), tnm_stage (string), ajcc_stage (string), '
       || 'treatments (array of strings), biomarkers (array of strings). No prose, no markdown. Note:'
       || chr(10) || chr(10) || note_text AS prompt,
       length(prompt)::int AS prompt_chars
FROM raw_clinical_notes

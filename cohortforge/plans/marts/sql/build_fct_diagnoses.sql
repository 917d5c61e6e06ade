SELECT note_id AS diagnosis_id, patient_id, primary_site, icdo3_code AS primary_site_code,
       ajcc_stage, tnm_stage, treatments, biomarkers
FROM note_extractions LEFT JOIN site_codes ON lower(primary_site) = lower(site_label)

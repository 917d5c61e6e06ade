SELECT patient_id, diagnosis.primary_site, primary_site_code, diagnosis.ajcc_stage, diagnosis.tnm_stage,
       treatments, biomarkers, valid_from AS patient_version_from
FROM ${mart_rows} AS diagnosis JOIN ${snapshot_dim_patient} USING (patient_id)
WHERE valid_to IS NULL

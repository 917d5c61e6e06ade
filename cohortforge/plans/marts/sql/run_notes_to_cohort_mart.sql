WITH fresh AS ${refresh_note_extractions}, new_states AS (
    SELECT patient_id, {'site': primary_site, 'stage': ajcc_stage, 'tnm': tnm_stage} AS new_state
    FROM fresh
    WHERE patient_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY patient_id ORDER BY note_id DESC, primary_site DESC, ajcc_stage DESC, tnm_stage DESC
    ) = 1
), old_states AS (
    SELECT patient_id, {'site': primary_site, 'stage': ajcc_stage, 'tnm': tnm_stage} AS old_state, valid_from
    FROM ${snapshot_dim_patient}
    WHERE valid_to IS NULL
), open_versions AS (
    SELECT patient_id,
           if(new_state IS NULL OR new_state IS NOT DISTINCT FROM old_state, valid_from,
              (SELECT max(extracted_at) + INTERVAL 24 HOUR FROM note_extractions)) AS patient_version_from
    FROM old_states FULL JOIN new_states USING (patient_id)
)
SELECT patient_id, primary_site, icdo3_code AS primary_site_code, ajcc_stage, tnm_stage,
       treatments, biomarkers, patient_version_from
FROM open_versions
LEFT JOIN fresh USING (patient_id)
LEFT JOIN site_codes ON lower(primary_site) = lower(site_label)

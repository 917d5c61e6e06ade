SELECT patient_id, diagnosis_id, primary_site_code, ajcc_stage, coalesce(labs, 0) AS lab_count
FROM ${mart_rows}
LEFT JOIN (SELECT patient_id, count(*) AS labs FROM ${staged_labs} GROUP BY ALL) USING (patient_id)

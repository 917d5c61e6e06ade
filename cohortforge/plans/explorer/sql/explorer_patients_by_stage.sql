SELECT selection, ajcc_stage, count(DISTINCT patient_id) AS patients
FROM ${selected_stages} JOIN ${mart_rows} USING (ajcc_stage)
GROUP BY ALL

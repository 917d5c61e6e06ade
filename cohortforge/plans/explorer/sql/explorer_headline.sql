SELECT selection, count(DISTINCT patient_id) AS patients, count(DISTINCT primary_site) AS primary_sites,
       count(DISTINCT ajcc_stage) AS stages_selected
FROM (VALUES ('all'), ('advanced'), ('none')) AS lines (selection)
LEFT JOIN ${selected_stages} USING (selection)
LEFT JOIN ${mart_rows} USING (ajcc_stage)
GROUP BY selection

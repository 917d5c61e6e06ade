SELECT grouping(primary_site_code, ajcc_stage, sex)::int AS rolled_up, primary_site_code, ajcc_stage, sex,
       count(DISTINCT patient_id) AS patients, count(*) AS mart_rows
FROM ${mart_rows} LEFT JOIN demographics USING (patient_id)
GROUP BY CUBE (primary_site_code, ajcc_stage, sex)
HAVING count(*) > 0

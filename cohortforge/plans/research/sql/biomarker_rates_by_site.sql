WITH coded AS (
    SELECT * FROM ${mart_rows} WHERE primary_site_code IS NOT NULL
), findings AS (
    SELECT *
    FROM (SELECT DISTINCT patient_id, primary_site_code, lower(trim(unnest(biomarkers), ' ')) AS biomarker FROM coded)
    WHERE biomarker <> ''
), sites AS (
    SELECT primary_site_code, count(DISTINCT patient_id) AS site_patients FROM coded GROUP BY ALL
), markers AS (
    SELECT biomarker, count(DISTINCT patient_id) / (SELECT count(DISTINCT patient_id) FROM coded) AS overall
    FROM findings
    GROUP BY biomarker
)
SELECT primary_site_code, biomarker, count(*) AS patients, site_patients,
       patients / site_patients AS site_rate, site_rate / overall AS lift
FROM findings JOIN sites USING (primary_site_code) JOIN markers USING (biomarker)
GROUP BY primary_site_code, biomarker, site_patients, overall

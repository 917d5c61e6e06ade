WITH fact AS ${build_fct_diagnoses}, mart AS ${mart_rows},
results (table_name, column_name, test_name, failing_rows, failing_values) AS (
    SELECT 'fct_diagnoses', 'diagnosis_id', 'not_null', count(*), 0 FROM fact WHERE diagnosis_id IS NULL
    UNION ALL
    SELECT 'fct_diagnoses', 'diagnosis_id', 'unique', count(*), count(DISTINCT diagnosis_id)
    FROM fact
    WHERE diagnosis_id IN (SELECT diagnosis_id FROM fact GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'fct_diagnoses', 'patient_id', 'not_null', count(*), 0 FROM fact WHERE patient_id IS NULL
    UNION ALL
    SELECT 'cohort_data_mart', 'patient_id', 'not_null', count(*), 0 FROM mart WHERE patient_id IS NULL
    UNION ALL
    SELECT 'cohort_data_mart', 'ajcc_stage', 'accepted_values', count(*), count(DISTINCT ajcc_stage)
    FROM mart
    WHERE ajcc_stage NOT IN ('I', 'II', 'IIA', 'IIB', 'III', 'IIIA', 'IIIB', 'IV')
)
SELECT *, failing_rows = 0 AS passed FROM results

WITH visits AS (
    SELECT DISTINCT patient_id, note_date FROM raw_clinical_notes WHERE patient_id IS NOT NULL AND note_date IS NOT NULL
), taken AS (
    SELECT DISTINCT patient_id, test_name, collected_at FROM raw_lab_results WHERE test_name IS NOT NULL
)
SELECT visits.patient_id, note_date, count(test_name) AS labs, count(DISTINCT test_name) AS tests,
       max(collected_at) AS last_collected_at
FROM visits
LEFT JOIN taken ON visits.patient_id = taken.patient_id AND collected_at::date BETWEEN note_date - 30 AND note_date
GROUP BY ALL

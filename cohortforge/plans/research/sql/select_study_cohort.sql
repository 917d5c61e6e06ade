WITH patients AS (
    SELECT patient_id, bool_or(ajcc_stage IN ('III', 'IIIA', 'IIIB', 'IV')) AS advanced,
           bool_or(list_contains([lower(trim(name, ' ')) FOR name IN treatments], 'radiotherapy')) AS irradiated
    FROM note_extractions
    WHERE patient_id IS NOT NULL
    GROUP BY patient_id
), creatinine AS (
    SELECT patient_id, first(value ORDER BY collected_at DESC, value DESC) AS latest
    FROM ${numeric_labs}
    WHERE test_name = 'Creatinine' AND value IS NOT NULL AND year(collected_at) = 2025
    GROUP BY patient_id
), screened AS (
    SELECT patient_id,
           CASE WHEN advanced IS NOT TRUE THEN 'stage'
                WHEN patient_key IS NULL OR death_date IS NOT NULL THEN 'register'
                WHEN (year(birth_date) BETWEEN 1946 AND 2007) IS NOT TRUE THEN 'age'
                WHEN irradiated THEN 'treatment'
                WHEN (latest <= 1.5) IS NOT TRUE THEN 'lab' END AS excluded_by
    FROM patients LEFT JOIN demographics USING (patient_id) LEFT JOIN creatinine USING (patient_id)
)
SELECT patient_id, excluded_by IS NULL AS included, excluded_by FROM screened

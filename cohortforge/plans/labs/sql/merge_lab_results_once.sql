SELECT result_id, patient_id, test_name, value AS test_value_num, collected_at,
       _loaded_at >= TIMESTAMP '2025-07-01' AS inserted_now
FROM ${numeric_labs}
WHERE result_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY result_id ORDER BY _loaded_at, collected_at, patient_id, test_name, test_value
) = 1

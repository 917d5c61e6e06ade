SELECT result_id, patient_id, test_name, test_value, collected_at,
       count(*) OVER result AS deliveries,
       count(DISTINCT [test_value]) OVER result > 1 AS corrected,
       min(_loaded_at) OVER result AS first_loaded_at,
       _loaded_at AS last_loaded_at
FROM raw_lab_results
WHERE result_id IS NOT NULL
WINDOW result AS (PARTITION BY result_id)
QUALIFY row_number() OVER (
    result ORDER BY _loaded_at DESC, collected_at DESC, patient_id DESC, test_name DESC, test_value DESC
) = 1

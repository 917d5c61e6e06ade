-- The rows of each result's first five-minute interval, and all rows without a result id.
SELECT result_id, patient_id, test_name, value AS test_value_num, collected_at,
       time_bucket(INTERVAL 5 MINUTE, _loaded_at) + INTERVAL 5 MINUTE AS merged_at
FROM ${numeric_labs}
QUALIFY result_id IS NULL OR merged_at = min(merged_at) OVER (PARTITION BY result_id)

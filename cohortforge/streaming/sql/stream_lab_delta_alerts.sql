SELECT patient_id, test_name, collected_at, _loaded_at, value AS current_value,
       lag(value) OVER (PARTITION BY patient_id, test_name ORDER BY _loaded_at, collected_at, value) AS previous_value
FROM ${numeric_labs}
WHERE value > 0 AND patient_id IS NOT NULL AND test_name IS NOT NULL AND collected_at IS NOT NULL
QUALIFY value >= 2 * previous_value OR value <= previous_value / 2

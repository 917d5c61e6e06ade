WITH latest AS (
    SELECT *
    FROM ${numeric_labs}
    WHERE value IS NOT NULL AND patient_id IS NOT NULL AND collected_at IS NOT NULL
      AND test_name IN ('PSA', 'Hemoglobin', 'Platelets', 'Creatinine', 'Albumin', 'LDH')
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, test_name ORDER BY collected_at DESC, _loaded_at DESC, value DESC
    ) = 1
)
SELECT patient_id,
       max(value) FILTER (test_name = 'PSA') AS psa,
       max(value) FILTER (test_name = 'Hemoglobin') AS hemoglobin,
       max(value) FILTER (test_name = 'Platelets') AS platelets,
       max(value) FILTER (test_name = 'Creatinine') AS creatinine,
       max(value) FILTER (test_name = 'Albumin') AS albumin,
       max(value) FILTER (test_name = 'LDH') AS ldh,
       max(collected_at) AS last_collected_at
FROM latest
GROUP BY patient_id

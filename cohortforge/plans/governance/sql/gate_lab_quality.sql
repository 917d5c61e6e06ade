SELECT result_id, patient_id, test_name, test_value, collected_at, _loaded_at,
       [reason FOR reason IN [
           if(result_id IS NULL, 'null_result_id', NULL),
           if(patient_id IS NULL, 'null_patient_id', NULL),
           if(patient_id IS NOT NULL AND patient_key IS NULL, 'unknown_patient', NULL),
           if(test_name IS NULL, 'null_test_name', NULL),
           if(collected_at IS NULL, 'null_collected_at', NULL),
           if(collected_at > _loaded_at, 'collected_after_load', NULL)
       ] IF reason IS NOT NULL] AS reasons
FROM raw_lab_results LEFT JOIN demographics USING (patient_id)
WHERE reasons <> []

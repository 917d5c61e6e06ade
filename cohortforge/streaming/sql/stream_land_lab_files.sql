SELECT result_id, patient_id, test_name, test_value, collected_at, file_path AS _file, arrived_at AS _loaded_at
FROM ${lab_records}
WHERE is_good AND starts_with(file_path, 'lab_results/')

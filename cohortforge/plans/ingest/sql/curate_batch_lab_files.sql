SELECT result_id, patient_id, test_name, test_value, collected_text, collected_at,
       is_good AS curated, file_path AS _file
FROM ${lab_records}
WHERE starts_with(file_path, 'lab_batch/')

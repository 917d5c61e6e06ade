SELECT file_path, string_split(file_path, '/')[-1] AS file_name, strlen(file_text) AS size_bytes,
       regexp_full_match(file_name, 'lab_results_[0-9]{8}_[a-z0-9]+\.csv') AS accepted,
       if(accepted, NULL,
          'Rejected file with bad name: ' || file_path || '. Expected lab_results_YYYYMMDD_<id>.csv') AS alert
FROM lab_files
WHERE starts_with(file_path, 'lab_results/') OR starts_with(file_path, 'lab_batch/')

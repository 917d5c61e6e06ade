WITH files AS ${gate_lab_files_by_name}, parsed AS (
    SELECT file_path, count(*) AS records FROM ${csv_fields} JOIN files USING (file_path)
    WHERE collection = 'labs' AND accepted
    GROUP BY file_path
), checked AS (
    SELECT file_path, result_id, time_bucket(INTERVAL 5 MINUTE, arrived_at) AS merge_start,
           result_id IS NOT NULL AND patient_key IS NOT NULL AND test_name IS NOT NULL
               AND coalesce(collected_at <= arrived_at, false) AS passed
    FROM ${lab_records} JOIN files USING (file_path) LEFT JOIN demographics USING (patient_id)
    WHERE accepted AND is_good
), merged AS (
    SELECT file_path, passed,
           passed AND merge_start = min(merge_start) OVER (PARTITION BY result_id, passed)
               AND NOT EXISTS (FROM raw_lab_results known WHERE known.result_id = checked.result_id) AS inserted
    FROM checked
)
SELECT file_path, accepted, coalesce(records, 0) AS rows_parsed, rows_parsed - count(passed) AS rows_malformed,
       count(*) FILTER (NOT passed) AS rows_quarantined,
       count(*) FILTER (passed AND NOT inserted) AS rows_already_staged,
       count(*) FILTER (inserted) AS rows_inserted
FROM files LEFT JOIN parsed USING (file_path) LEFT JOIN merged USING (file_path)
GROUP BY file_path, accepted, records

-- The records of the lab files that have five fields.
SELECT file_path, arrived_at, fields[1] AS result_id, fields[2] AS patient_id, fields[3] AS test_name,
       fields[4] AS test_value, fields[5] AS collected_text,
       if(regexp_full_match(fields[5], '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d'),
          try_cast(fields[5] AS timestamp), NULL) AS collected_at,
       collected_text IS NULL OR collected_at IS NOT NULL AS is_good
FROM ${csv_fields}
WHERE collection = 'labs' AND len(fields) = 5

SELECT result_id, patient_id, test_name,
       if(regexp_full_match(test_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
          AND isfinite(try_cast(test_value AS double)), try_cast(test_value AS double), NULL) AS test_value_num,
       collected_at, time_bucket(INTERVAL 5 MINUTE, _loaded_at) + INTERVAL 5 MINUTE AS merged_at
FROM ${stream_land_lab_files} ANTI JOIN raw_lab_results USING (result_id)
QUALIFY result_id IS NULL OR merged_at = min(merged_at) OVER (PARTITION BY result_id)

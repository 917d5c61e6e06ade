SELECT file_path,
       count(is_good) AS rows_parsed,
       count(*) FILTER (is_good) AS rows_loaded,
       count(*) FILTER (NOT is_good) AS errors_seen,
       CASE WHEN errors_seen = 0 THEN 'loaded' WHEN rows_loaded = 0 THEN 'failed' ELSE 'partial' END AS status
FROM note_files LEFT JOIN ${note_records} USING (file_path)
GROUP BY file_path

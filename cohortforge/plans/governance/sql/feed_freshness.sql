WITH arrivals (feed, arrival) AS (
    SELECT 'raw_lab_results', _loaded_at FROM raw_lab_results
    UNION ALL SELECT 'raw_clinical_notes', _loaded_at FROM raw_clinical_notes
    UNION ALL SELECT 'raw_pathology_json', _loaded_at FROM raw_pathology_json
    UNION ALL SELECT 'arrival_events', received_at FROM arrival_events
    UNION ALL SELECT 'model_replies', replied_at FROM model_replies
    UNION ALL SELECT 'note_extractions', extracted_at FROM note_extractions
    UNION ALL SELECT 'lab_files', arrived_at FROM lab_files
    UNION ALL SELECT 'note_files', arrived_at FROM note_files
    UNION ALL SELECT 'pathology_files', arrived_at FROM pathology_files
), marked AS (
    SELECT *, arrival::date - lag(arrival::date) OVER (PARTITION BY feed ORDER BY arrival) - 1 AS silence,
           arrival::date = max(arrival::date) OVER (PARTITION BY feed) AS on_last_day
    FROM arrivals
), feeds (feed) AS (
    VALUES ('raw_lab_results'), ('raw_clinical_notes'), ('raw_pathology_json'), ('arrival_events'),
           ('model_replies'), ('note_extractions'), ('lab_files'), ('note_files'), ('pathology_files')
)
SELECT feed, count(arrival) AS total_rows, count(DISTINCT arrival::date) AS active_days,
       greatest(max(silence), DATE '2026-02-01' - max(arrival::date) - 1, 0)::int AS longest_silence_days,
       max(arrival) AS last_arrival, count(*) FILTER (on_last_day) AS rows_on_last_day,
       (DATE '2026-02-01' - max(arrival::date))::int AS days_since_last_arrival
FROM feeds LEFT JOIN marked USING (feed)
GROUP BY feed

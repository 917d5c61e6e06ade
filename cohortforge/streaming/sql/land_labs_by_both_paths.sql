WITH landed AS (
    SELECT *, if(starts_with(file_path, 'lab_results/'), 'stream', 'batch') AS ingest_path
    FROM ${lab_records}
    WHERE is_good AND (starts_with(file_path, 'lab_results/') OR starts_with(file_path, 'lab_batch/'))
), shared AS (
    SELECT result_id AS shared_id FROM landed GROUP BY result_id HAVING count(DISTINCT ingest_path) = 2
)
SELECT ingest_path, arrived_at::date AS arrival_date, count(DISTINCT file_path) AS files, count(*) AS landed_rows,
       count(DISTINCT result_id) AS result_ids, count(DISTINCT shared_id) AS shared_ids
FROM landed LEFT JOIN shared ON result_id = shared_id
GROUP BY ALL

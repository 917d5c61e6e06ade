SELECT collected_at::date AS collection_date, test_name, count(*) AS landed_rows,
       count(*) FILTER (_loaded_at > collected_at + INTERVAL 24 HOUR) AS late_rows,
       count(value) AS numeric_rows, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM ${numeric_labs}
WHERE collected_at IS NOT NULL
GROUP BY ALL

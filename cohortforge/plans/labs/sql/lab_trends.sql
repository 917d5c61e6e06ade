SELECT patient_id, test_name, count(*) AS measurements, min(collected_at) AS first_at, max(collected_at) AS last_at,
       avg(value) AS mean_value,
       regr_slope(value, (epoch_us(collected_at) - epoch_us(TIMESTAMP '2025-01-01')) / (365.25 * 86400e6))
           AS slope_per_year
FROM (SELECT DISTINCT patient_id, test_name, collected_at, value FROM ${numeric_labs})
WHERE COLUMNS(*) IS NOT NULL
GROUP BY patient_id, test_name
HAVING count(DISTINCT collected_at::date) >= 3

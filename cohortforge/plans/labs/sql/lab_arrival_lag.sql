WITH months AS (
    SELECT date_trunc('month', _loaded_at)::date AS load_month, count(*) AS landed_rows,
           count(*) FILTER (seconds IS NULL) AS undated_rows, count(*) FILTER (seconds < 0) AS early_rows,
           count(*) FILTER (seconds > 86400) AS late_rows,
           list(seconds ORDER BY seconds) FILTER (seconds >= 0) AS lags
    FROM (SELECT _loaded_at, floor((epoch_us(_loaded_at) - epoch_us(collected_at)) / 1e6)::bigint AS seconds
          FROM raw_lab_results)
    GROUP BY 1
)
SELECT * EXCLUDE (lags), lags[(len(lags) + 1) // 2] AS median_lag, lags[(95 * len(lags) + 99) // 100] AS p95_lag
FROM months

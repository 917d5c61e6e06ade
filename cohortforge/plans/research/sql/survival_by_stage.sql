WITH days AS (
    SELECT first_stage, duration AS day_no,
           (sum(count(*)) OVER (PARTITION BY first_stage ORDER BY duration DESC))::bigint AS at_risk,
           count(*) FILTER (died) AS deaths, count(*) FILTER (NOT died) AS censored
    FROM ${followed_patients}
    GROUP BY first_stage, duration
)
SELECT *, product(1 - deaths / at_risk) OVER (PARTITION BY first_stage ORDER BY day_no) AS survival FROM days

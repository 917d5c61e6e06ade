SELECT selection, (row_number() OVER (PARTITION BY selection ORDER BY count(*) DESC, treatment))::int AS place,
       treatment, count(*) AS mentions
FROM (SELECT selection, unnest(treatments) AS treatment FROM ${selected_stages} JOIN ${mart_rows} USING (ajcc_stage))
GROUP BY selection, treatment
QUALIFY place <= 15

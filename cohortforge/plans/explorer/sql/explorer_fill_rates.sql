SELECT count(*) AS mart_rows,
       floor(1000 * count(primary_site) / nullif(count(*), 0) + 0.5) / 10 AS site_fill_pct,
       floor(1000 * count(ajcc_stage) / nullif(count(*), 0) + 0.5) / 10 AS stage_fill_pct
FROM ${mart_rows}

SELECT ajcc_stage, (row_number() OVER (ORDER BY ajcc_stage))::int AS list_position
FROM ${selected_stages}
WHERE selection = 'all'

WITH changes AS (
    SELECT *, {'site': primary_site, 'stage': ajcc_stage, 'tnm': tnm_stage} AS state
    FROM ${patient_states}
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY patient_id ORDER BY run_at)
)
SELECT patient_id, primary_site, ajcc_stage, tnm_stage, run_at AS loaded_at, run_at AS valid_from,
       lead(run_at) OVER (PARTITION BY patient_id ORDER BY run_at) AS valid_to
FROM changes

WITH periods AS (
    SELECT *, lead(note_date) OVER (PARTITION BY patient_id ORDER BY note_date) AS next_date FROM ${staged_dates}
)
SELECT result_id, lab.patient_id, test_name, collected_at, note_date AS stage_date, ajcc_stage
FROM raw_lab_results AS lab
LEFT JOIN periods
  ON lab.patient_id = periods.patient_id
 AND collected_at::date >= note_date AND collected_at::date < coalesce(next_date, DATE 'infinity')

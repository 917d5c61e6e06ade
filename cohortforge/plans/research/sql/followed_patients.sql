-- Each registered patient from their first staged date to death or the end of 2025.
SELECT *, coalesce(year(death_date) < 2026, false) AS died,
       (if(died, death_date, DATE '2025-12-31') - first_date)::int AS duration
FROM (SELECT patient_id, min(note_date) AS first_date, arg_min(ajcc_stage, note_date) AS first_stage
      FROM ${staged_dates} GROUP BY patient_id)
JOIN demographics USING (patient_id)
WHERE duration >= 0

WITH events AS (
    SELECT patient_id, note_date AS event_date, note_id FROM raw_clinical_notes
    UNION ALL BY NAME
    SELECT patient_id, collected_at::date AS event_date, result_id FROM raw_lab_results
    UNION ALL BY NAME
    SELECT patient_id, collected_at AS event_date, report_id FROM ${identified_reports}
), days AS (
    SELECT patient_id, event_date, count(DISTINCT note_id) AS notes, count(DISTINCT result_id) AS labs,
           count(DISTINCT report_id) AS reports,
           (event_date - lag(event_date) OVER (PARTITION BY patient_id ORDER BY event_date))::int AS days_since_previous
    FROM events
    WHERE patient_id IS NOT NULL AND event_date IS NOT NULL
    GROUP BY patient_id, event_date
)
SELECT *, (1 + count(*) FILTER (days_since_previous > 60) OVER (PARTITION BY patient_id ORDER BY event_date))::int
          AS episode_no
FROM days

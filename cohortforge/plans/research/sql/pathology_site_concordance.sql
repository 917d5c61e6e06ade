WITH reports AS MATERIALIZED (
    SELECT *, row_number() OVER () AS report_no FROM ${identified_reports} WHERE collected_at IS NOT NULL
), sites AS (
    SELECT patient_id, note_date, lower(trim(primary_site, ' ')) AS note_site
    FROM ${dated_extractions}
    WHERE note_site <> ''
)
SELECT report_id, reports.patient_id, collected_at, specimen, note_site,
       (note_date - collected_at)::int AS days_apart, contains(lower(specimen), note_site) AS concordant
FROM reports LEFT JOIN sites ON reports.patient_id = sites.patient_id AND abs(note_date - collected_at) <= 90
QUALIFY row_number() OVER (PARTITION BY report_no ORDER BY abs(days_apart), note_date, note_site) = 1

WITH sightings (patient_id, source) AS (
    SELECT patient_id, 'register' FROM demographics
    UNION ALL SELECT patient_id, 'notes' FROM raw_clinical_notes
    UNION ALL SELECT patient_id, 'mart' FROM note_extractions
    UNION ALL SELECT patient_id, 'labs' FROM raw_lab_results
    UNION ALL SELECT patient_id, 'pathology' FROM ${identified_reports}
), flags AS (
    SELECT bool_or(source = 'register') AS in_register, bool_or(source = 'notes') AS in_notes,
           bool_or(source = 'mart') AS in_mart, bool_or(source = 'labs') AS in_labs,
           bool_or(source = 'pathology') AS in_pathology, count(*) FILTER (source = 'labs') AS labs
    FROM sightings
    WHERE patient_id IS NOT NULL
    GROUP BY patient_id
)
SELECT * EXCLUDE (labs), count(*) AS patients, sum(labs)::bigint AS lab_rows FROM flags GROUP BY ALL

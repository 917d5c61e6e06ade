WITH landed AS (
    SELECT if(json_valid(report_json), report_json, NULL) AS document, _file FROM raw_pathology_json
    UNION ALL
    SELECT report_json, _file FROM ${pathology_elements}
), typed AS (
    SELECT document ->> 'report_id' AS report_id, document ->> 'patient_id' AS patient_id,
           document ->> 'specimen' AS specimen, document ->> 'diagnosis' AS diagnosis,
           document ->> 'grade' AS grade, document ->> 'collected_at' AS date_text,
           if(regexp_full_match(date_text, '\d{4}-\d\d-\d\d'), try_cast(date_text AS date), NULL) AS collected_at,
           _file
    FROM landed
)
SELECT * EXCLUDE (date_text) FROM typed WHERE date_text IS NULL OR collected_at IS NOT NULL

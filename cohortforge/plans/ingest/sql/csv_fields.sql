-- Every record of the note and lab files as a list of fields.
WITH files AS (
    SELECT 'notes' AS collection, * FROM note_files
    UNION ALL
    SELECT 'labs', * FROM lab_files
), records AS (
    SELECT collection, file_path, arrived_at,
           unnest(regexp_extract_all(regexp_replace(file_text, '^[^\n]*', ''), '(?:"[^"]*"|[^"\r\n])+')) AS record
    FROM files
)
SELECT collection, file_path, arrived_at,
       [nullif(nullif(if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw), ''), 'NULL')
        FOR raw IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
FROM records

-- The top-level elements of the valid pathology files.
WITH files AS MATERIALIZED (
    SELECT file_path, file_text
    FROM pathology_files
    WHERE contains(file_path, 'pathology') AND ends_with(file_path, '.json') AND json_valid(file_text)
), lists AS (
    SELECT file_path,
           json_extract(if(json_type(file_text) = 'ARRAY', file_text, '[' || file_text || ']'), '$[*]') AS items
    FROM files
)
SELECT file_path AS _file, generate_subscripts(items, 1) - 1 AS element_no,
       coalesce(unnest(items)::varchar, 'null') AS report_json
FROM lists

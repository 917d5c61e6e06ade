-- The landed pathology elements that are JSON objects.
SELECT if(json_valid(report_json), report_json, NULL) AS document, _loaded_at
FROM raw_pathology_json
WHERE json_type(document) = 'OBJECT'

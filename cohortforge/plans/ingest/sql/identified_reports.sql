-- The pathology reports that name a patient; only JSON strings count as values.
SELECT if(json_type(document, '$.report_id') = 'VARCHAR', document ->> 'report_id', NULL) AS report_id,
       document ->> 'patient_id' AS patient_id,
       if(regexp_full_match(document ->> 'collected_at', '\d{4}-\d\d-\d\d'),
          try_cast(document ->> 'collected_at' AS date), NULL) AS collected_at,
       if(json_type(document, '$.specimen') = 'VARCHAR', document ->> 'specimen', NULL) AS specimen
FROM ${pathology_objects}
WHERE json_type(document, '$.patient_id') = 'VARCHAR'

WITH objects AS MATERIALIZED ${pathology_objects}
SELECT member.key AS json_key,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(member.type)
            ELSE 'number' END AS json_type,
       count(*) AS reports,
       count(*) / (SELECT count(*) FROM objects) AS share,
       min(_loaded_at) AS first_seen,
       max(_loaded_at) AS last_seen,
       member.key IN ('report_id', 'patient_id', 'specimen', 'diagnosis', 'grade', 'collected_at') AS modelled
FROM objects, json_each(document) AS member
GROUP BY 1, 2

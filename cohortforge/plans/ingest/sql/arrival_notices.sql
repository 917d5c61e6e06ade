-- One row per object key that a message announces.
WITH records AS (
    SELECT message_id, received_at,
           unnest(json_extract(if(json_valid(payload), payload, NULL), '$.Records[*]')) AS record
    FROM arrival_events
)
SELECT message_id, received_at, record ->> '$.s3.object.key' AS object_key
FROM records
WHERE json_type(record, '$.s3.object.key') = 'VARCHAR'

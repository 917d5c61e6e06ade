SELECT coalesce(object_key, stored.file_path) AS file_path,
       CASE WHEN count(object_key) = 0 THEN 'unannounced'
            WHEN count(arrived_at) = 0 THEN 'missing'
            ELSE 'matched' END AS status,
       count(object_key) AS notices,
       count(DISTINCT message_id) AS messages,
       floor((epoch_us(min(received_at)) - epoch_us(min(arrived_at))) / 1e6)::bigint AS delay_seconds
FROM ${arrival_notices} FULL JOIN lab_files AS stored ON object_key = stored.file_path
GROUP BY 1

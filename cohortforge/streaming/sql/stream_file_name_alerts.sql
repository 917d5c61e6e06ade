SELECT message_id, received_at, object_key, string_split(object_key, '/')[-1] AS file_name,
       regexp_full_match(file_name, 'lab_results_[0-9]{8}_[a-z0-9]+\.csv') AS accepted,
       if(accepted, NULL,
          'Rejected file with bad name: ' || object_key || '. Expected lab_results_YYYYMMDD_<id>.csv') AS alert
FROM ${arrival_notices}

WITH replies AS (
    SELECT *, if(json_valid(reply_text), reply_text, NULL) AS document FROM model_replies
)
SELECT note_id, replied_at, coalesce(json_type(document) = 'OBJECT', false) AS is_parsed,
       document ->> 'primary_site' AS primary_site, document ->> 'histology' AS histology,
       document ->> 'ajcc_stage' AS ajcc_stage, document ->> 'tnm_stage' AS tnm_stage,
       if(json_type(document, '$.treatments') = 'ARRAY', document ->> '$.treatments[*]', NULL) AS treatments,
       if(json_type(document, '$.biomarkers') = 'ARRAY', document ->> '$.biomarkers[*]', NULL) AS biomarkers
FROM replies

WITH latest AS (
    SELECT note_id,
           regexp_replace(replace(replace(reply_text, '```json', ''), '```', ''), '^\s+|\s+$', '', 'g') AS raw_json,
           if(json_valid(raw_json), raw_json, NULL) AS document
    FROM model_replies
    QUALIFY row_number() OVER (PARTITION BY note_id ORDER BY replied_at DESC, reply_text DESC NULLS LAST) = 1
)
SELECT note_id, patient_id, raw_json, coalesce(json_type(document) = 'OBJECT', false) AS is_parsed,
       document ->> 'primary_site' AS primary_site, document ->> 'ajcc_stage' AS ajcc_stage,
       document ->> 'tnm_stage' AS tnm_stage,
       coalesce(document ->> '$.treatments[*]', []) AS treatments,
       coalesce(document ->> '$.biomarkers[*]', []) AS biomarkers
FROM raw_clinical_notes LEFT JOIN latest USING (note_id)

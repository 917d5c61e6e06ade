-- The fields that the rules read from each distinct note text, landed or still in a file.
WITH texts AS (
    SELECT note_text, lower(note_text) AS text
    FROM (SELECT note_text FROM raw_clinical_notes UNION SELECT note_text FROM ${note_records})
), labels AS (
    SELECT string_agg(regexp_escape(label), '|' ORDER BY length(label) DESC) AS choices
    FROM (SELECT DISTINCT lower(trim(site_label, ' ')) AS label FROM site_codes)
    WHERE label <> ''
)
SELECT note_text,
       nullif(regexp_extract(text, '(?:^|[^\pL\p{Nd}])(' || choices || ')(?:[^\pL\p{Nd}]|$)', 1), '') AS primary_site,
       nullif(upper(regexp_extract(
           ' ' || text || ' ', '(?s).*[^\pL\p{Nd}]stage:? +(i|ii|iia|iib|iii|iiia|iiib|iv)[^\pL\p{Nd}]', 1
       )), '') AS ajcc_stage,
       nullif(translate(regexp_extract(text, 't[0-4][a-c]? ?n[0-3] ?m[01]'), 'tnm ', 'TNM'), '') AS tnm_stage
FROM texts, labels

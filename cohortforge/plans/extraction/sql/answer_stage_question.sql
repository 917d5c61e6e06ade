WITH notes AS (
    SELECT note_id, ' ' || note_text || ' ' AS text,
           regexp_extract(
               text, '(?is)^(.*[^\pL\p{Nd}](?:stage|stg):? +)((?:IV|I{1,3}|[1-4])[ABC]?)[^\pL\p{Nd}]', ['lead', 'value']
           ) AS last
    FROM raw_clinical_notes
)
-- A '#' before each keyword gives neighboring mentions a boundary each.
SELECT note_id,
       coalesce(len(regexp_extract_all(
           regexp_replace(text, '(?i)([^\pL\p{Nd}])(stage|stg)', '\1#\2', 'g'),
           '(?i)#(?:stage|stg):? +(?:IV|I{1,3}|[1-4])[ABC]?[^\pL\p{Nd}]'
       )), 0)::int AS mentions,
       nullif(last.value, '') AS stage_answer,
       nullif(length(last.lead), 0)::int AS answer_start
FROM notes

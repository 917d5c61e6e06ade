WITH listed AS (
    SELECT DISTINCT note_id, lower(trim(unnest(treatments), ' ')) AS treatment FROM note_extractions
), candidates AS MATERIALIZED (
    SELECT note_id, treatment, lower(note_text) AS text
    FROM raw_clinical_notes
    JOIN (SELECT DISTINCT treatment FROM listed WHERE treatment <> '') ON contains(lower(note_text), treatment)
    WHERE note_id IS NOT NULL
)
SELECT DISTINCT note_id, treatment, listed.note_id IS NOT NULL AS extracted
FROM candidates LEFT JOIN listed USING (note_id, treatment)
WHERE list_bool_or([
    text[place:place + length(treatment) - 1] = treatment
    AND NOT regexp_matches(if(place > 1, text[place - 1], '') || text[place + length(treatment)], '[\pL\p{Nd}]')
    FOR place IN range(strpos(text, treatment), length(text) - strpos(reverse(text), reverse(treatment)) + 2)
])

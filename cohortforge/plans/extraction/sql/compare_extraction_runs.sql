WITH sides AS (
    SELECT true AS is_old, note_id, primary_site, ajcc_stage, tnm_stage
    FROM note_extractions SEMI JOIN raw_clinical_notes USING (note_id)
    UNION ALL
    SELECT false, note_id, primary_site, ajcc_stage, tnm_stage
    FROM ${refresh_note_extractions} SEMI JOIN note_extractions USING (note_id)
), facts AS (
    SELECT DISTINCT is_old, note_id, field_name, lower(trim(value, ' ')) AS value
    FROM sides UNPIVOT (value FOR field_name IN (primary_site, ajcc_stage, tnm_stage))
), lists AS (
    SELECT note_id, field_name,
           coalesce(list(value ORDER BY value) FILTER (is_old), []) AS old_values,
           coalesce(list(value ORDER BY value) FILTER (NOT is_old), []) AS new_values
    FROM facts
    WHERE value <> ''
    GROUP BY ALL
)
SELECT *, CASE WHEN old_values = [] THEN 'gained' WHEN new_values = [] THEN 'lost' ELSE 'changed' END AS change_kind
FROM lists
WHERE old_values <> new_values

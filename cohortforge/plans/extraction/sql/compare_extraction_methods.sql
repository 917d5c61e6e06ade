WITH methods (method) AS (
    VALUES ('stored'), ('replies'), ('rules')
), sides (method, is_gold, note_id, primary_site, ajcc_stage, tnm_stage) AS (
    SELECT method, true, note_id, primary_site, ajcc_stage, tnm_stage FROM gold_labels, methods
    UNION ALL SELECT 'stored', false, note_id, primary_site, ajcc_stage, tnm_stage FROM note_extractions
    UNION ALL SELECT 'replies', false, note_id, primary_site, ajcc_stage, tnm_stage FROM ${refresh_note_extractions}
    UNION ALL SELECT 'rules', false, note_id, primary_site, ajcc_stage, tnm_stage FROM ${extract_fields_by_rules}
), facts AS (
    SELECT method, field, bool_or(is_gold) AS labelled, bool_or(NOT is_gold) AS predicted
    FROM sides UNPIVOT (value FOR field IN (primary_site, ajcc_stage, tnm_stage))
    WHERE trim(value, ' ') <> '' AND note_id IN (SELECT note_id FROM gold_labels)
    GROUP BY method, field, note_id, lower(trim(value, ' '))
), lines AS (
    SELECT method, unnest(['primary_site', 'ajcc_stage', 'tnm_stage', 'micro']) AS field_name FROM methods
)
SELECT lines.method, field_name,
       count(*) FILTER (labelled AND predicted) AS tp,
       count(*) FILTER (NOT labelled) AS fp,
       count(*) FILTER (NOT predicted) AS fn,
       tp / nullif(tp + fp, 0) AS precision_score,
       tp / nullif(tp + fn, 0) AS recall_score,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1_score
FROM lines LEFT JOIN facts ON lines.method = facts.method AND field_name IN (field, 'micro')
GROUP BY lines.method, field_name

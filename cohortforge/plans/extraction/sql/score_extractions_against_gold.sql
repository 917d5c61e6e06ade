WITH sides AS (
    SELECT true AS is_gold, note_id, primary_site, ajcc_stage, tnm_stage FROM gold_labels WHERE note_id IS NOT NULL
    UNION ALL
    SELECT false, note_id, primary_site, ajcc_stage, tnm_stage
    FROM note_extractions SEMI JOIN gold_labels USING (note_id)
), facts AS (
    SELECT field, bool_or(is_gold) AS labelled, bool_or(NOT is_gold) AS predicted
    FROM sides UNPIVOT (value FOR field IN (primary_site, ajcc_stage, tnm_stage))
    WHERE trim(value, ' ') <> ''
    GROUP BY field, note_id, lower(trim(value, ' '))
)
SELECT field_name,
       count(*) FILTER (labelled AND predicted) AS tp,
       count(*) FILTER (NOT labelled) AS fp,
       count(*) FILTER (NOT predicted) AS fn,
       tp / nullif(tp + fp, 0) AS precision_score,
       tp / nullif(tp + fn, 0) AS recall_score,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1_score
FROM (VALUES ('primary_site'), ('ajcc_stage'), ('tnm_stage'), ('micro')) AS lines (field_name)
LEFT JOIN facts ON field_name IN (field, 'micro')
GROUP BY field_name

WITH classes AS (
    SELECT is_gold, note_id, upper(trim(ajcc_stage, ' ')) AS stage,
           CASE WHEN stage IN ('I', 'II', 'IIA', 'IIB', 'III', 'IIIA', 'IIIB', 'IV') THEN stage
                WHEN stage IS NULL OR stage = '' THEN 'missing'
                ELSE 'other' END AS class
    FROM (SELECT true AS is_gold, note_id, ajcc_stage FROM gold_labels
          UNION ALL
          SELECT false, note_id, ajcc_stage FROM note_extractions)
    WHERE note_id IS NOT NULL
), cells AS (
    SELECT gold.class AS gold_stage, coalesce(found.class, 'not_extracted') AS extracted_stage,
           count(DISTINCT gold.note_id) AS notes
    FROM classes AS gold LEFT JOIN classes AS found ON gold.note_id = found.note_id AND NOT found.is_gold
    WHERE gold.is_gold
    GROUP BY ALL
)
SELECT *, notes / sum(notes) OVER (PARTITION BY gold_stage) AS share FROM cells

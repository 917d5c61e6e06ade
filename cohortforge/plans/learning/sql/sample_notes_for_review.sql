WITH candidates AS (
    SELECT note_id,
           coalesce(arg_max(ajcc_stage,
                            list_position(['I', 'II', 'IIA', 'IIB', 'III', 'IIIA', 'IIIB', 'IV'], ajcc_stage)),
                    'other') AS stratum
    FROM note_extractions ANTI JOIN gold_labels USING (note_id)
    WHERE note_id IS NOT NULL
    GROUP BY note_id
)
SELECT note_id, stratum,
       (row_number() OVER (PARTITION BY stratum ORDER BY sha256('review-1:' || note_id)))::int AS draw_no,
       count(*) OVER (PARTITION BY stratum) AS stratum_size, stratum_size / least(stratum_size, 25) AS weight
FROM candidates
QUALIFY draw_no <= 25

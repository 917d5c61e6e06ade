WITH counted AS (
    SELECT note_id, [lower(word) FOR word IN regexp_extract_all(note_text, '\pL+')] AS words,
           len([word FOR word IN words
                IF word IN ('improved', 'comfortable', 'stable', 'tolerating', 'better', 'resolved', 'good')]) AS good,
           len([word FOR word IN words
                IF word IN ('fatigue', 'worse', 'worsening', 'pain', 'nausea', 'weak', 'fever')]) AS bad
    FROM raw_clinical_notes
)
SELECT note_id, coalesce(good, 0)::int AS positive_words, coalesce(bad, 0)::int AS negative_words,
       if(good + bad = 0, 0, (good - bad) / (good + bad)) AS note_sentiment
FROM counted

WITH specimens AS (
    SELECT DISTINCT patient_id, collected_at FROM ${identified_reports} WHERE collected_at IS NOT NULL
)
SELECT specimens.patient_id, collected_at, count(DISTINCT note_id) AS followup_notes,
       first(note_id ORDER BY note_date, note_id) AS first_note_id, (min(note_date) - collected_at)::int AS days_to_note
FROM specimens
LEFT JOIN raw_clinical_notes AS notes
  ON specimens.patient_id = notes.patient_id AND note_id IS NOT NULL
 AND note_date BETWEEN collected_at AND collected_at + 30
GROUP BY specimens.patient_id, collected_at

SELECT note_id AS encounter_id, note.patient_id, note.primary_site, note.ajcc_stage, note.tnm_stage,
       valid_from AS patient_version_from
FROM note_extractions AS note
LEFT JOIN ${snapshot_dim_patient} AS patient ON note.patient_id = patient.patient_id AND valid_to IS NULL

-- The diagnoses that have a patient.
SELECT * FROM ${build_fct_diagnoses} WHERE patient_id IS NOT NULL

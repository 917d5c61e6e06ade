WITH eligible AS (
    SELECT patient_id, sex, clinic_id, birth_date, count(*) FILTER (ajcc_stage = 'IV') > 0 AS is_case
    FROM note_extractions JOIN demographics USING (patient_id)
    GROUP BY ALL
), pairs AS (
    SELECT cases.patient_id AS case_id, controls.patient_id AS control_id,
           abs(cases.birth_date - controls.birth_date)::int AS days_apart
    FROM eligible AS cases JOIN eligible AS controls USING (sex, clinic_id)
    WHERE cases.is_case AND NOT controls.is_case AND days_apart <= 1826
)
SELECT case_id, (row_number() OVER (PARTITION BY case_id ORDER BY days_apart, control_id))::int AS match_no,
       control_id, days_apart
FROM pairs
QUALIFY match_no <= 3

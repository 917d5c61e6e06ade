SELECT ajcc_stage, count(*) AS patients FROM ${current_patient_dimension} GROUP BY ajcc_stage

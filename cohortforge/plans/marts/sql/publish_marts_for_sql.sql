WITH versions AS ${snapshot_dim_patient}, counted AS (
    SELECT 'fct_diagnoses' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM ${build_fct_diagnoses}
    UNION ALL BY NAME
    SELECT 'fct_encounter' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM ${build_fct_encounter}
    UNION ALL BY NAME
    SELECT 'cohort_data_mart' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM ${build_cohort_mart}
    UNION ALL BY NAME
    SELECT 'dim_patient_snapshot' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM versions
    UNION ALL BY NAME
    SELECT 'dim_patient' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM versions WHERE valid_to IS NULL
)
SELECT table_name, column_name, counts[1] AS total_rows, counts[1] - counts[2] AS null_rows,
       counts[3] AS distinct_values
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE counts)

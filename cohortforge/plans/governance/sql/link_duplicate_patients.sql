WITH RECURSIVE details AS (
    SELECT patient_id, merged_into, nullif(birth_date, DATE '1900-01-01') AS born,
           nullif(nullif(phone, ''), '555-000-0000') AS phone,
           nullif(lower(trim(given_name, ' ')), '') AS given_name,
           nullif(lower(trim(family_name, ' ')), '') AS family_name
    FROM demographics
), one_way (a, b) AS (
    SELECT one.patient_id, other.patient_id
    FROM details AS one JOIN details AS other ON one.merged_into = other.patient_id
    UNION
    SELECT one.patient_id, other.patient_id
    FROM details AS one JOIN details AS other USING (born)
    WHERE one.phone = other.phone OR (one.given_name = other.given_name AND one.family_name = other.family_name)
), reach (patient_id, reached) AS (
    SELECT patient_id, patient_id FROM demographics
    UNION
    SELECT patient_id, b FROM reach JOIN (SELECT a, b FROM one_way UNION SELECT b, a FROM one_way) ON reached = a
)
SELECT patient_id, min(reached) AS person_id, count(*) AS registrations FROM reach GROUP BY patient_id

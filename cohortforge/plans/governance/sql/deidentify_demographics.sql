SELECT sha256('study-1:' || patient_id) AS patient_token,
       if(year(birth_date) < 1930, 1930, year(birth_date) // 10 * 10)::int AS birth_decade,
       sex, postal_code[1:3] AS postal_area, year(death_date)::int AS death_year,
       count(*) OVER (PARTITION BY birth_decade, sex, postal_area) AS group_size,
       group_size < 5 AS small_group
FROM demographics

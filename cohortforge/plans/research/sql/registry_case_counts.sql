WITH cases AS (
    SELECT patient_id, icdo3_code[1:3] AS organ_code, year(min(note_date))::int AS diagnosis_year
    FROM ${dated_extractions} JOIN site_codes ON lower(primary_site) = lower(site_label)
    WHERE icdo3_code IS NOT NULL
    GROUP BY ALL
)
SELECT diagnosis_year, organ_code, if(upper(sex) IN ('F', 'M'), upper(sex), 'U') AS sex,
       if(diagnosis_year - year(birth_date) BETWEEN 0 AND 110,
          (diagnosis_year - year(birth_date)) // 10 * 10, NULL)::int
           AS age_band,
       count(*) AS cases
FROM cases LEFT JOIN demographics USING (patient_id)
GROUP BY 1, 2, 3, 4

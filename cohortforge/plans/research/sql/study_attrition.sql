WITH screened AS ${select_study_cohort}
SELECT step, criterion, count(patient_id) AS excluded,
       ((SELECT count(*) FROM screened) - sum(count(patient_id)) OVER (ORDER BY step))::bigint AS remaining
FROM (VALUES (1, 'stage'), (2, 'register'), (3, 'age'), (4, 'treatment'), (5, 'lab')) AS steps (step, criterion)
LEFT JOIN screened ON criterion = excluded_by
GROUP BY step, criterion

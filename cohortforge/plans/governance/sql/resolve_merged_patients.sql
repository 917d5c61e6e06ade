WITH RECURSIVE walks (patient_id, path, onward) AS (
    SELECT patient_id, [patient_id], merged_into FROM demographics
    UNION ALL
    SELECT walks.patient_id, list_append(path, onward), merged_into
    FROM walks JOIN demographics ON demographics.patient_id = onward
    WHERE NOT list_contains(path, onward)
), ends AS (
    SELECT *, list_position(path, onward) AS cycle_start
    FROM walks
    QUALIFY len(path) = max(len(path)) OVER (PARTITION BY patient_id)
)
SELECT patient_id,
       if(cycle_start IS NULL, path[-1], list_min(path[cycle_start:])) AS survivor_id,
       if(cycle_start IS NULL, len(path) - 1, NULL)::int AS hops,
       CASE WHEN onward IS NULL THEN 'resolved' WHEN cycle_start IS NULL THEN 'dangling' ELSE 'cycle' END AS status
FROM ends

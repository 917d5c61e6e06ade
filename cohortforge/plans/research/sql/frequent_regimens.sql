WITH RECURSIVE baskets AS (
    SELECT DISTINCT patient_id,
           list_sort(list_distinct([nullif(lower(trim(name, ' ')), '') FOR name IN treatments])) AS items
    FROM note_extractions
    WHERE patient_id IS NOT NULL AND len(items) > 0
), subsets (patient_id, items, regimen) AS (
    SELECT patient_id, items, [unnest(items)] FROM baskets
    UNION ALL
    SELECT patient_id, items, list_append(regimen, unnest([item FOR item IN items IF item > regimen[-1]])) FROM subsets
), treated AS (
    SELECT count(DISTINCT patient_id) AS n FROM baskets
)
SELECT regimen, len(regimen)::int AS regimen_size, count(DISTINCT patient_id) AS patients, patients / n AS support
FROM subsets, treated
GROUP BY regimen, n
HAVING patients >= 2 AND 100 * patients >= n

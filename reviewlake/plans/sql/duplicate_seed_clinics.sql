-- Clinic ids (trimmed id cell) listed on more than one seed row.
WITH keyed AS (
    SELECT regexp_replace(id, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') AS clinic_key, row_index
    FROM seed_rows
)
SELECT clinic_key, count(*) AS row_count, min(row_index) AS first_row_index,
       list_sort(list(row_index)) AS row_indexes
FROM keyed
WHERE clinic_key IS NOT NULL AND clinic_key <> ''
GROUP BY clinic_key
HAVING count(*) > 1

-- Seed rows at positions 11 to 510 by row_index, before any filter.
SELECT * EXCLUDE (position)
FROM (SELECT *, row_number() OVER (ORDER BY row_index) AS position FROM seed_rows)
WHERE position BETWEEN 11 AND 510

-- Relevance-rank requests for the seed_rows layout: url from google_map_url then web,
-- facility id from facility_id, fid, gid, id (else the url); index keeps each row's position.
WITH cells AS (
    SELECT row_number() OVER (ORDER BY row_index) AS position,
        regexp_replace(coalesce(web, ''), '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') <> '' AS flagged,
        coalesce(regexp_replace(coalesce(nullif(google_map_url, ''), nullif(web, '')),
                                '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g'), '') AS url,
        coalesce(regexp_replace(coalesce(nullif(facility_id, ''), nullif(fid, ''), nullif(gid, ''), nullif(id, '')),
                                '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g'), '') AS fac
    FROM seed_rows
)
SELECT position AS "index", url, CASE WHEN fac <> '' THEN fac ELSE url END AS facility_id
FROM cells
WHERE flagged AND url <> ''

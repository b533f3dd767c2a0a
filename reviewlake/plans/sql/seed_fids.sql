-- First cell per seed row (column order) that, trimmed, is a whole place FID.
WITH trimmed AS (
    SELECT row_index,
        [regexp_replace(facility_id, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g'),
         regexp_replace(id, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g'),
         regexp_replace(facility_name, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g'),
         regexp_replace(address, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g'),
         regexp_replace(prefecture, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g'),
         regexp_replace(google_map_url, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g'),
         regexp_replace(gid, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g'),
         regexp_replace(fid, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g'),
         regexp_replace(web, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g'),
         regexp_replace(memo, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g')] AS cells
    FROM seed_rows
)
SELECT row_index,
       list_filter(cells, lambda c: c IS NOT NULL AND regexp_full_match(c, '0x[0-9a-f]+:0x[0-9a-f]+', 'i'))[1] AS fid
FROM trimmed

-- Alias resolution for the seed_rows layout: url (google_map_url, web), facility id
-- (facility_id, id, gid), fid (fid), address (address, prefecture); '' when none.
SELECT row_index,
    coalesce(regexp_replace(coalesce(nullif(google_map_url, ''), nullif(web, '')), '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g'), '') AS url,
    coalesce(regexp_replace(coalesce(nullif(facility_id, ''), nullif(id, ''), nullif(gid, '')), '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g'), '') AS facility_id,
    coalesce(regexp_replace(nullif(fid, ''), '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g'), '') AS fid,
    coalesce(regexp_replace(coalesce(nullif(address, ''), nullif(prefecture, '')), '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g'), '') AS address
FROM seed_rows

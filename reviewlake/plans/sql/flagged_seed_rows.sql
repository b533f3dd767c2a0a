-- Seed rows whose web flag, trimmed of Unicode white space, is not empty.
SELECT *
FROM seed_rows
WHERE regexp_replace(coalesce(web, ''), '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') <> ''

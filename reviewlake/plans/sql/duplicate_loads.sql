-- Raw objects held by more than one raw row, with load counts, times and distinct payloads.
WITH raw AS (
    SELECT 'raw_reviews' AS raw_table, * FROM raw_reviews
    UNION ALL SELECT 'raw_facilities', * FROM raw_facilities
    UNION ALL SELECT 'raw_serp_responses', * FROM raw_serp_responses
)
SELECT
    raw_table, raw_object_uri,
    count(*) AS load_count,
    count(DISTINCT loaded_at) AS distinct_load_times,
    min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS last_loaded_at,
    count(DISTINCT raw_payload) AS distinct_payloads
FROM raw
GROUP BY raw_table, raw_object_uri
HAVING count(*) > 1

-- Loads that arrived more than a day after extraction, one row per (table, object, load time);
-- when rows of one load disagree, the greatest (extracted_at, source_run_id) wins.
WITH raw AS (
    SELECT 'raw_reviews' AS raw_table, * FROM raw_reviews
    UNION ALL SELECT 'raw_facilities', * FROM raw_facilities
    UNION ALL SELECT 'raw_serp_responses', * FROM raw_serp_responses
),
late AS (
    SELECT raw_table, raw_object_uri, loaded_at, source_run_id, extracted_at,
        CAST(floor((epoch_us(loaded_at) - epoch_us(extracted_at)) / 1000000) AS BIGINT) AS delay_seconds
    FROM raw
    WHERE epoch_us(loaded_at) - epoch_us(extracted_at) > CAST(86400 AS BIGINT) * 1000000
),
picked AS (
    SELECT raw_table, raw_object_uri, loaded_at,
        max({'e': extracted_at, 'r': source_run_id, 'd': delay_seconds}) AS w
    FROM late
    GROUP BY raw_table, raw_object_uri, loaded_at
)
SELECT raw_table, raw_object_uri, loaded_at, w.r AS source_run_id, w.e AS extracted_at, w.d AS delay_seconds
FROM picked

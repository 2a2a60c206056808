-- One typed row per distinct successful heart-rate fetch whose payload is a non-empty JSON object
-- and whose three values are numbers that fit INT after rounding half away from zero.
WITH f AS (
    SELECT DISTINCT ON (fetch_id) fetch_id, user_id, date, fetched_at, try(json(payload)) AS j
    FROM raw_fetches WHERE kind = 'heart_rate' AND error IS NULL
), obj AS (
    SELECT * FROM f WHERE json_type(j) = 'OBJECT' AND json_keys(j) <> []
), vals AS (
    SELECT o.fetch_id, k.col, json_type(o.j, '$.' || k.key) AS t, json_extract_string(o.j, '$.' || k.key) AS s
    FROM obj o, (VALUES ('restingHeartRate', 'resting_heart_rate'), ('minHeartRate', 'min_heart_rate'), ('maxHeartRate', 'max_heart_rate')) k(key, col)
), typed AS (
    SELECT fetch_id, col, t,
           CASE WHEN t IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN round(try_cast(s AS DECIMAL(38, 10)), 0) END AS n
    FROM vals
), bad AS (
    SELECT DISTINCT fetch_id FROM typed
    WHERE t IS NOT NULL AND t <> 'NULL' AND (n IS NULL OR n < -2147483648 OR n > 2147483647)
)
SELECT o.fetch_id, o.user_id, o.date,
       CAST(max(CASE WHEN col = 'resting_heart_rate' THEN n END) AS INTEGER) AS resting_heart_rate,
       CAST(max(CASE WHEN col = 'min_heart_rate' THEN n END) AS INTEGER) AS min_heart_rate,
       CAST(max(CASE WHEN col = 'max_heart_rate' THEN n END) AS INTEGER) AS max_heart_rate,
       o.fetched_at AS extracted_at
FROM obj o JOIN typed USING (fetch_id)
WHERE o.fetch_id NOT IN (SELECT fetch_id FROM bad)
GROUP BY o.fetch_id, o.user_id, o.date, o.fetched_at

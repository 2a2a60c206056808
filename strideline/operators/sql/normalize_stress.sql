-- One typed row per distinct successful stress fetch whose payload is a non-empty JSON object
-- and whose eight values are numbers that fit INT after rounding half away from zero.
WITH f AS (
    SELECT DISTINCT ON (fetch_id) fetch_id, user_id, date, fetched_at, try(json(payload)) AS j
    FROM raw_fetches WHERE kind = 'stress' AND error IS NULL
), obj AS (
    SELECT * FROM f WHERE json_type(j) = 'OBJECT' AND json_keys(j) <> []
), vals AS (
    SELECT o.fetch_id, k.col, json_type(o.j, '$.' || k.key) AS t, json_extract_string(o.j, '$.' || k.key) AS s
    FROM obj o, (VALUES
        ('averageStressLevel', 'avg_stress_level'), ('maxStressLevel', 'max_stress_level'),
        ('stressDuration', 'stress_duration_seconds'), ('restStressDuration', 'rest_stress_duration'),
        ('activityStressDuration', 'activity_stress_duration'), ('lowStressDuration', 'low_stress_duration'),
        ('mediumStressDuration', 'medium_stress_duration'), ('highStressDuration', 'high_stress_duration')) k(key, col)
), typed AS (
    SELECT fetch_id, col, t,
           CASE WHEN t IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN round(try_cast(s AS DECIMAL(38, 10)), 0) END AS n
    FROM vals
), bad AS (
    SELECT DISTINCT fetch_id FROM typed
    WHERE t IS NOT NULL AND t <> 'NULL' AND (n IS NULL OR n < -2147483648 OR n > 2147483647)
)
SELECT o.fetch_id, o.user_id, o.date,
       CAST(max(CASE WHEN col = 'avg_stress_level' THEN n END) AS INTEGER) AS avg_stress_level,
       CAST(max(CASE WHEN col = 'max_stress_level' THEN n END) AS INTEGER) AS max_stress_level,
       CAST(max(CASE WHEN col = 'stress_duration_seconds' THEN n END) AS INTEGER) AS stress_duration_seconds,
       CAST(max(CASE WHEN col = 'rest_stress_duration' THEN n END) AS INTEGER) AS rest_stress_duration,
       CAST(max(CASE WHEN col = 'activity_stress_duration' THEN n END) AS INTEGER) AS activity_stress_duration,
       CAST(max(CASE WHEN col = 'low_stress_duration' THEN n END) AS INTEGER) AS low_stress_duration,
       CAST(max(CASE WHEN col = 'medium_stress_duration' THEN n END) AS INTEGER) AS medium_stress_duration,
       CAST(max(CASE WHEN col = 'high_stress_duration' THEN n END) AS INTEGER) AS high_stress_duration,
       o.fetched_at AS extracted_at
FROM obj o JOIN typed USING (fetch_id)
WHERE o.fetch_id NOT IN (SELECT fetch_id FROM bad)
GROUP BY o.fetch_id, o.user_id, o.date, o.fetched_at

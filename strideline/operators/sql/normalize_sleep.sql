-- One typed row per distinct successful sleep fetch. A list counts its first element; the counted
-- value must be a non-empty object; present, non-null sleepLevels, its stages and sleepScores must be
-- objects; values are numbers that fit INT after rounding half away from zero.
WITH f AS (
    SELECT DISTINCT ON (fetch_id) fetch_id, user_id, date, fetched_at, try(json(payload)) AS j
    FROM raw_fetches WHERE kind = 'sleep' AND error IS NULL
), counted AS (
    SELECT fetch_id, user_id, date, fetched_at, CASE WHEN json_type(j) = 'ARRAY' THEN json_extract(j, '$[0]') ELSE j END AS c
    FROM f WHERE j IS NOT NULL
), obj AS (
    SELECT * FROM counted WHERE json_type(c) = 'OBJECT' AND json_keys(c) <> []
), parents AS (
    SELECT o.fetch_id FROM obj o, (VALUES ('$.sleepLevels'), ('$.sleepLevels.deep'), ('$.sleepLevels.light'), ('$.sleepLevels.rem'), ('$.sleepScores')) p(path)
    WHERE json_type(o.c, p.path) IS NOT NULL AND json_type(o.c, p.path) NOT IN ('NULL', 'OBJECT')
), vals AS (
    SELECT o.fetch_id, k.col, json_type(o.c, k.path) AS t, json_extract_string(o.c, k.path) AS s
    FROM obj o, (VALUES ('$.sleepTimeSeconds', 'total_sleep_seconds'), ('$.sleepLevels.deep.seconds', 'deep_sleep_seconds'),
                        ('$.sleepLevels.light.seconds', 'light_sleep_seconds'), ('$.sleepLevels.rem.seconds', 'rem_sleep_seconds'),
                        ('$.sleepScores.overall', 'sleep_score')) k(path, col)
), typed AS (
    SELECT fetch_id, col, t,
           CASE WHEN t IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN round(try_cast(s AS DECIMAL(38, 10)), 0) END AS n
    FROM vals
), bad AS (
    SELECT DISTINCT fetch_id FROM typed
    WHERE t IS NOT NULL AND t <> 'NULL' AND (n IS NULL OR n < -2147483648 OR n > 2147483647)
    UNION SELECT fetch_id FROM parents
)
SELECT o.fetch_id, o.user_id, o.date,
       CAST(max(CASE WHEN col = 'total_sleep_seconds' THEN n END) AS INTEGER) AS total_sleep_seconds,
       CAST(max(CASE WHEN col = 'deep_sleep_seconds' THEN n END) AS INTEGER) AS deep_sleep_seconds,
       CAST(max(CASE WHEN col = 'light_sleep_seconds' THEN n END) AS INTEGER) AS light_sleep_seconds,
       CAST(max(CASE WHEN col = 'rem_sleep_seconds' THEN n END) AS INTEGER) AS rem_sleep_seconds,
       CAST(max(CASE WHEN col = 'sleep_score' THEN n END) AS INTEGER) AS sleep_score,
       o.fetched_at AS extracted_at
FROM obj o JOIN typed USING (fetch_id)
WHERE o.fetch_id NOT IN (SELECT fetch_id FROM bad)
GROUP BY o.fetch_id, o.user_id, o.date, o.fetched_at

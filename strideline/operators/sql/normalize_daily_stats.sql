-- One typed row per distinct successful daily-stats fetch whose payload is a non-empty JSON object.
-- INT and DECIMAL(10,2) values round half away from zero and must fit; DOUBLE values are kept.
WITH f AS (
    SELECT DISTINCT ON (fetch_id) fetch_id, user_id, date, fetched_at, try(json(payload)) AS j
    FROM raw_fetches WHERE kind = 'daily_stats' AND error IS NULL
), obj AS (
    SELECT * FROM f WHERE json_type(j) = 'OBJECT' AND json_keys(j) <> []
), vals AS (
    SELECT o.fetch_id, k.col, k.typ, json_type(o.j, '$.' || k.key) AS t, json_extract_string(o.j, '$.' || k.key) AS s
    FROM obj o, (VALUES
        ('totalSteps', 'total_steps', 'int'), ('totalDistance', 'total_distance_meters', 'dec'),
        ('totalKilocalories', 'total_calories', 'int'), ('activeKilocalories', 'active_calories', 'int'),
        ('bmrKilocalories', 'bmr_calories', 'int'), ('highlyActiveSeconds', 'highly_active_seconds', 'int'),
        ('activeSeconds', 'active_seconds', 'int'), ('sedentarySeconds', 'sedentary_seconds', 'int'),
        ('sleepingSeconds', 'sleeping_seconds', 'int'), ('floorsAscended', 'floors_climbed', 'dbl'),
        ('floorsDescended', 'floors_descended', 'dbl'), ('intensityMinutesGoal', 'intensity_minutes_goal', 'int'),
        ('moderateIntensityMinutes', 'intensity_minutes', 'int'), ('vigorousIntensityMinutes', 'vigorous_intensity_minutes', 'int')
    ) k(key, col, typ)
), typed AS (
    SELECT fetch_id, col, typ, t,
           CASE WHEN t IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND typ = 'int' THEN round(try_cast(s AS DECIMAL(38, 10)), 0) END AS n,
           CASE WHEN t IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND typ = 'dec' THEN round(try_cast(s AS DECIMAL(38, 10)), 2) END AS d,
           CASE WHEN t IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN try_cast(s AS DOUBLE) END AS x
    FROM vals
), bad AS (
    SELECT DISTINCT fetch_id FROM typed
    WHERE t IS NOT NULL AND t <> 'NULL' AND (
        (typ = 'int' AND (n IS NULL OR n < -2147483648 OR n > 2147483647))
        OR (typ = 'dec' AND (d IS NULL OR abs(d) >= 100000000))
        OR (typ = 'dbl' AND (x IS NULL OR isinf(x))))
)
SELECT o.fetch_id, o.user_id, o.date,
       CAST(max(CASE WHEN col = 'total_steps' THEN n END) AS INTEGER) AS total_steps,
       CAST(max(CASE WHEN col = 'total_distance_meters' THEN d END) AS DECIMAL(10, 2)) AS total_distance_meters,
       CAST(max(CASE WHEN col = 'total_calories' THEN n END) AS INTEGER) AS total_calories,
       CAST(max(CASE WHEN col = 'active_calories' THEN n END) AS INTEGER) AS active_calories,
       CAST(max(CASE WHEN col = 'bmr_calories' THEN n END) AS INTEGER) AS bmr_calories,
       CAST(max(CASE WHEN col = 'highly_active_seconds' THEN n END) AS INTEGER) AS highly_active_seconds,
       CAST(max(CASE WHEN col = 'active_seconds' THEN n END) AS INTEGER) AS active_seconds,
       CAST(max(CASE WHEN col = 'sedentary_seconds' THEN n END) AS INTEGER) AS sedentary_seconds,
       CAST(max(CASE WHEN col = 'sleeping_seconds' THEN n END) AS INTEGER) AS sleeping_seconds,
       max(CASE WHEN col = 'floors_climbed' THEN x END) AS floors_climbed,
       max(CASE WHEN col = 'floors_descended' THEN x END) AS floors_descended,
       CAST(max(CASE WHEN col = 'intensity_minutes_goal' THEN n END) AS INTEGER) AS intensity_minutes_goal,
       CAST(max(CASE WHEN col = 'intensity_minutes' THEN n END) AS INTEGER) AS intensity_minutes,
       CAST(max(CASE WHEN col = 'vigorous_intensity_minutes' THEN n END) AS INTEGER) AS vigorous_intensity_minutes,
       o.fetched_at AS extracted_at
FROM obj o JOIN typed USING (fetch_id)
WHERE o.fetch_id NOT IN (SELECT fetch_id FROM bad)
GROUP BY o.fetch_id, o.user_id, o.date, o.fetched_at

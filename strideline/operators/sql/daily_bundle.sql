-- The latest fetch of each of five kinds per user-day; only days whose latest stats fetch succeeded with valid JSON.
-- Steps, heart rate and sleep unwrap a non-empty list to its first element; body only if an object.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, date, kind ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM raw_fetches WHERE kind IN ('daily_stats', 'steps', 'heart_rate', 'sleep', 'body_composition')
    ) WHERE rn = 1
), parsed AS (
    SELECT user_id, date, kind, CASE WHEN error IS NULL THEN try(json(payload)) END AS j FROM latest
), shaped AS (
    SELECT user_id, date, kind,
           CASE WHEN kind IN ('steps', 'heart_rate', 'sleep') AND json_type(j) = 'ARRAY' AND json_array_length(j) > 0
                THEN json_extract(j, '$[0]') ELSE j END AS v
    FROM parsed
)
SELECT user_id, date,
       max(CASE WHEN kind = 'daily_stats' THEN CAST(v AS VARCHAR) END) AS stats,
       max(CASE WHEN kind = 'steps' AND json_type(v) <> 'NULL' THEN CAST(v AS VARCHAR) END) AS steps,
       max(CASE WHEN kind = 'heart_rate' AND json_type(v) <> 'NULL' THEN CAST(v AS VARCHAR) END) AS heart_rate,
       max(CASE WHEN kind = 'sleep' AND json_type(v) <> 'NULL' THEN CAST(v AS VARCHAR) END) AS sleep,
       max(CASE WHEN kind = 'body_composition' AND json_type(v) = 'OBJECT' THEN CAST(v AS VARCHAR) END) AS body
FROM shaped
GROUP BY user_id, date
HAVING count(*) FILTER (WHERE kind = 'daily_stats' AND v IS NOT NULL) = 1

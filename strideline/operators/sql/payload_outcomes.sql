-- uses: normalize_heart_rate, normalize_sleep, normalize_daily_stats, normalize_stress, normalize_body_composition, normalize_activities
-- Outcome of every distinct fetch: privacy_protected, then error (failed, invalid JSON, or rejected by its
-- kind's typing rules), then empty (JSON null, {} or []), else ok.
WITH f AS (
    SELECT DISTINCT ON (fetch_id) fetch_id, user_id, date, kind, fetched_at, error, try(json(payload)) AS j FROM raw_fetches
), yielded AS (
    SELECT fetch_id FROM normalize_heart_rate UNION ALL SELECT fetch_id FROM normalize_sleep
    UNION ALL SELECT fetch_id FROM normalize_daily_stats UNION ALL SELECT fetch_id FROM normalize_stress
    UNION ALL SELECT fetch_id FROM normalize_body_composition
), elements AS (
    SELECT f.fetch_id, count(*) AS n FROM f, json_each(f.j) e
    WHERE f.kind = 'activities' AND f.error IS NULL AND json_type(f.j) = 'ARRAY' GROUP BY 1
), accepted AS (
    SELECT fetch_id, count(*) AS n FROM normalize_activities GROUP BY 1
), shaped AS (
    SELECT f.*,
        (json_type(j) = 'NULL' OR (json_type(j) = 'OBJECT' AND json_keys(j) = []) OR (json_type(j) = 'ARRAY' AND json_array_length(j) = 0)) AS empty_json,
        CASE WHEN json_type(j) = 'ARRAY' THEN json_extract(j, '$[0]') ELSE j END AS counted
    FROM f
), checked AS (
    SELECT s.*,
        CASE
            WHEN kind = 'activities' THEN json_type(j) <> 'ARRAY' OR coalesce(e.n, 0) <> coalesce(a.n, 0)
            WHEN kind = 'sleep' THEN NOT (empty_json OR json_type(counted) = 'NULL'
                                          OR (json_type(counted) = 'OBJECT' AND json_keys(counted) = [])
                                          OR (json_type(counted) = 'ARRAY' AND json_array_length(counted) = 0))
                                     AND s.fetch_id NOT IN (SELECT fetch_id FROM yielded)
            WHEN kind IN ('heart_rate', 'daily_stats', 'stress', 'body_composition')
                THEN NOT (json_type(j) = 'NULL' OR (json_type(j) = 'OBJECT' AND json_keys(j) = []))
                     AND s.fetch_id NOT IN (SELECT fetch_id FROM yielded)
            ELSE false
        END AS rejected
    FROM shaped s LEFT JOIN elements e USING (fetch_id) LEFT JOIN accepted a USING (fetch_id)
)
SELECT fetch_id, user_id, date, kind, fetched_at,
    CASE WHEN kind = 'daily_stats' AND error LIKE '%privacyProtected%' THEN 'privacy_protected'
         WHEN error IS NOT NULL OR j IS NULL OR rejected THEN 'error'
         WHEN empty_json THEN 'empty'
         ELSE 'ok' END AS outcome
FROM checked

-- uses: payload_outcomes, normalize_activities
-- Per user-day with a fetch of the six staged kinds: accepted activities in the latest activities fetch, and
-- partial when the latest fetch of any of those kinds has outcome error.
WITH staged AS (
    SELECT * FROM payload_outcomes WHERE kind IN ('activities', 'heart_rate', 'sleep', 'daily_stats', 'stress', 'body_composition')
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, date, kind ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM staged
    ) WHERE rn = 1
), accepted AS (
    SELECT fetch_id, count(*) AS n FROM normalize_activities GROUP BY 1
)
SELECT l.user_id, l.date,
       CAST(coalesce(sum(CASE WHEN l.kind = 'activities' THEN a.n END), 0) AS INTEGER) AS activities,
       CASE WHEN bool_or(l.outcome = 'error') THEN 'partial' ELSE 'success' END AS status
FROM latest l LEFT JOIN accepted a USING (fetch_id)
GROUP BY l.user_id, l.date

-- uses: payload_outcomes
-- Days in each user's span of requested dates (six staged kinds) with no ok or empty fetch of those kinds.
WITH staged AS (
    SELECT * FROM payload_outcomes WHERE kind IN ('activities', 'heart_rate', 'sleep', 'daily_stats', 'stress', 'body_composition')
), spans AS (
    SELECT user_id, min(date) AS lo, max(date) AS hi FROM staged GROUP BY 1
), days AS (
    SELECT user_id, CAST(d AS DATE) AS date FROM spans, generate_series(lo, hi, INTERVAL 1 DAY) t(d)
)
SELECT user_id, date FROM days
WHERE NOT EXISTS (SELECT 1 FROM staged s WHERE s.user_id = days.user_id AND s.date = days.date AND s.outcome IN ('ok', 'empty'))

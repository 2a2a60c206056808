-- uses: upsert_daily_metrics, stage_daily_stats, stage_heart_rate
-- The upserted metrics with steps, calories and maximum heart rate from the staged tables where these have them.
WITH filled AS (
    SELECT m.*, coalesce(s.total_steps, m.total_steps) AS steps, coalesce(s.total_calories, m.total_calories) AS calories,
           coalesce(s.active_calories, m.active_calories) AS active, coalesce(h.max_heart_rate, m.max_heart_rate) AS highest
    FROM upsert_daily_metrics m
    LEFT JOIN stage_daily_stats s ON s.user_id = m.user_id AND s.date = m.date
    LEFT JOIN stage_heart_rate h ON h.user_id = m.user_id AND h.date = m.date
)
SELECT user_id, date, steps AS total_steps, calories AS total_calories, active AS active_calories, resting_heart_rate, highest AS max_heart_rate,
       activities_count, total_distance_km, total_activity_duration_minutes, biological_age, longevity_score,
       CASE WHEN (steps, calories, active, highest) IS DISTINCT FROM (total_steps, total_calories, active_calories, max_heart_rate)
            THEN TIMESTAMP '2025-01-01 00:00:00' ELSE processed_at END AS processed_at
FROM filled

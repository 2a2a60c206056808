-- uses: normalize_heart_rate, normalize_activities, daily_metrics
-- Daily metrics of the user-days touched by fetches from 2024-12-01 on: days of heart-rate rows and start days
-- of accepted activities in those fetches, when the day has staged heart rate.
WITH touched AS (
    SELECT user_id, date FROM normalize_heart_rate WHERE extracted_at >= TIMESTAMP '2024-12-01 00:00:00'
    UNION
    SELECT user_id, CAST(start_time AS DATE) FROM normalize_activities
    WHERE extracted_at >= TIMESTAMP '2024-12-01 00:00:00' AND start_time IS NOT NULL
)
SELECT m.user_id, m.date, m.resting_heart_rate, m.activities_count, m.total_distance_km,
       m.total_activity_duration_minutes, m.biological_age, m.longevity_score
FROM daily_metrics m JOIN touched t ON t.user_id = m.user_id AND t.date = m.date

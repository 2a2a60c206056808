-- The stored daily metrics, unchanged.
SELECT user_id, date, total_steps, total_calories, active_calories, resting_heart_rate, max_heart_rate, activities_count,
       total_distance_km, total_activity_duration_minutes, biological_age, longevity_score, processed_at
FROM daily_metrics_store

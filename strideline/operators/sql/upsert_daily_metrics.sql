-- uses: daily_metrics
-- Stored rows of days without an update unchanged; new days inserted; on existing days seven columns
-- come from the update, even when NULL, and the other four from the store.
SELECT coalesce(u.user_id, t.user_id) AS user_id, coalesce(u.date, t.date) AS date,
       CASE WHEN t.user_id IS NOT NULL THEN t.total_steps ELSE u.total_steps END AS total_steps,
       CASE WHEN t.user_id IS NOT NULL THEN t.total_calories ELSE u.total_calories END AS total_calories,
       CASE WHEN t.user_id IS NOT NULL THEN t.active_calories ELSE u.active_calories END AS active_calories,
       CASE WHEN u.user_id IS NOT NULL THEN u.resting_heart_rate ELSE t.resting_heart_rate END AS resting_heart_rate,
       CASE WHEN t.user_id IS NOT NULL THEN t.max_heart_rate ELSE u.max_heart_rate END AS max_heart_rate,
       CASE WHEN u.user_id IS NOT NULL THEN u.activities_count ELSE t.activities_count END AS activities_count,
       CASE WHEN u.user_id IS NOT NULL THEN u.total_distance_km ELSE t.total_distance_km END AS total_distance_km,
       CASE WHEN u.user_id IS NOT NULL THEN u.total_activity_duration_minutes ELSE t.total_activity_duration_minutes END AS total_activity_duration_minutes,
       CASE WHEN u.user_id IS NOT NULL THEN u.biological_age ELSE t.biological_age END AS biological_age,
       CASE WHEN u.user_id IS NOT NULL THEN u.longevity_score ELSE t.longevity_score END AS longevity_score,
       CASE WHEN u.user_id IS NOT NULL THEN u.processed_at ELSE t.processed_at END AS processed_at
FROM daily_metrics_store t FULL OUTER JOIN daily_metrics u ON t.user_id = u.user_id AND t.date = u.date

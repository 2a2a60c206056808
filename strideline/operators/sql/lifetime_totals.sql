-- Lifetime sums of activity counts and of the stored, already rounded kilometres.
SELECT user_id, CAST(sum(activities_count) AS BIGINT) AS total_activities, CAST(sum(total_distance_km) AS DECIMAL(20, 2)) AS total_km
FROM daily_metrics_store GROUP BY user_id

-- uses: join_day_activities
-- Per staged heart-rate day: matched activities, kilometres (2 decimals) and minutes (integer),
-- rounding half away from zero, NULL sums as 0.
SELECT user_id, date, resting_heart_rate,
       CAST(count(*) FILTER (WHERE matched) AS INTEGER) AS activities_count,
       CAST(round(coalesce(sum(distance_meters), 0) * 0.001, 2) AS DECIMAL(10, 2)) AS total_distance_km,
       CAST(round(CAST(coalesce(sum(duration_seconds), 0) AS DECIMAL(20, 0)) / 60, 0) AS INTEGER) AS total_activity_duration_minutes
FROM join_day_activities
GROUP BY user_id, date, resting_heart_rate

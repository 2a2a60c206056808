-- uses: stage_activities
-- Staged activities starting from 2024-12-18 to 2024-12-31 (the 14 days before 2025-01-01), in display shape.
SELECT user_id, activity_id,
       CASE WHEN activity_type IS NULL OR activity_type = '' THEN 'unknown' ELSE activity_type END AS activity_type,
       CASE WHEN activity_name IS NULL OR activity_name = '' THEN 'Activity' ELSE activity_name END AS activity_name,
       coalesce(strftime(start_time, '%Y-%m-%dT%H:%M:%S'), '') AS start_time,
       CASE WHEN coalesce(duration_seconds, 0) = 0 THEN 0.0 ELSE duration_seconds / 60.0 END AS duration_minutes,
       CASE WHEN coalesce(distance_meters, 0) = 0 THEN 0.0 ELSE CAST(distance_meters AS DOUBLE) / 1000.0 END AS distance_km,
       coalesce(calories, 0) AS calories, coalesce(avg_heart_rate, 0) AS avg_heart_rate, coalesce(max_heart_rate, 0) AS max_heart_rate
FROM stage_activities
WHERE CAST(start_time AS DATE) BETWEEN DATE '2024-12-18' AND DATE '2024-12-31'

-- uses: normalize_activities
-- First write of each (user_id, activity_id): earliest extracted_at, then smallest fetch_id, then position.
-- Elements without an id never conflict and all stay.
SELECT user_id, activity_id, activity_type, activity_name, start_time, duration_seconds, distance_meters, calories,
       avg_heart_rate, max_heart_rate, avg_speed, elevation_gain, extracted_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, activity_id ORDER BY extracted_at, fetch_id, position) AS rn
    FROM normalize_activities WHERE activity_id IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT user_id, activity_id, activity_type, activity_name, start_time, duration_seconds, distance_meters, calories,
       avg_heart_rate, max_heart_rate, avg_speed, elevation_gain, extracted_at
FROM normalize_activities WHERE activity_id IS NULL

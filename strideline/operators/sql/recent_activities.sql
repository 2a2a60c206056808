-- uses: stage_activities
-- Ten newest staged activities per user (NULL starts first), in display shape.
SELECT user_id, CAST(rank AS INTEGER) AS rank,
       CASE WHEN activity_type IS NULL OR activity_type = '' THEN 'unknown' ELSE activity_type END AS activity_type,
       CASE WHEN activity_name IS NULL OR activity_name = '' THEN 'Activity' ELSE activity_name END AS activity_name,
       coalesce(strftime(start_time, '%Y-%m-%dT%H:%M:%S'), '') AS start_time,
       CASE WHEN coalesce(duration_seconds, 0) = 0 THEN 0.0 ELSE duration_seconds / 60.0 END AS duration_minutes,
       CASE WHEN coalesce(distance_meters, 0) = 0 THEN 0.0 ELSE CAST(distance_meters AS DOUBLE) / 1000.0 END AS distance_km,
       coalesce(calories, 0) AS calories, coalesce(avg_heart_rate, 0) AS avg_heart_rate, coalesce(max_heart_rate, 0) AS max_heart_rate
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY start_time DESC NULLS FIRST, activity_id DESC NULLS LAST,
                                 extracted_at DESC NULLS LAST, activity_name ASC NULLS LAST) AS rank
    FROM stage_activities
) WHERE rank <= 10

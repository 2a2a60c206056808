-- uses: stage_activities
-- Lifetime count, kilometres and minutes per user and staged type, unrounded.
SELECT user_id, activity_type, count(*) AS activities,
       coalesce(sum(CAST(distance_meters AS DOUBLE)) / 1000.0, 0.0) AS total_km,
       coalesce(sum(CAST(duration_seconds AS DOUBLE)) / 60.0, 0.0) AS total_minutes
FROM stage_activities GROUP BY 1, 2

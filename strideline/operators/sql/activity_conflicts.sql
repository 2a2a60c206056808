-- uses: normalize_activities
-- Activity ids delivered with more than one distinct content (NULLs equal), with versions and deliveries.
WITH versions AS (
    SELECT user_id, activity_id, activity_type, activity_name, start_time, duration_seconds, distance_meters, calories,
           avg_heart_rate, max_heart_rate, avg_speed, elevation_gain, count(*) AS n
    FROM normalize_activities WHERE activity_id IS NOT NULL
    GROUP BY ALL
)
SELECT user_id, activity_id, count(*) AS versions, CAST(sum(n) AS BIGINT) AS deliveries
FROM versions GROUP BY 1, 2 HAVING count(*) >= 2

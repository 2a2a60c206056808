-- uses: daily_bundle, activity_summaries
-- Per user with any fetch: the 2024-06-01 bundle as one JSON object and the first five listed activities as a JSON array.
WITH users AS (SELECT DISTINCT user_id FROM raw_fetches),
bundle AS (
    SELECT user_id, CAST(json_object('stats', json(stats), 'steps', json(steps), 'heart_rate', json(heart_rate),
                                     'sleep', json(sleep), 'body', json(body)) AS VARCHAR) AS bundle
    FROM daily_bundle WHERE date = DATE '2024-06-01'
),
recent AS (
    SELECT user_id, CAST(to_json((list(json_object('user_id', user_id, 'position', position, 'id', id, 'name', name, 'type', type,
        'start_time', start_time, 'duration', duration, 'distance', distance, 'calories', calories,
        'avg_heart_rate', avg_heart_rate, 'max_heart_rate', max_heart_rate, 'elevation_gain', elevation_gain,
        'avg_speed', avg_speed, 'max_speed', max_speed) ORDER BY position))[1:5]) AS VARCHAR) AS recent
    FROM activity_summaries GROUP BY user_id
)
SELECT u.user_id, TIMESTAMP '2025-01-01 00:00:00' AS extraction_time, DATE '2024-06-01' AS target_date, b.bundle, r.recent
FROM users u LEFT JOIN bundle b USING (user_id) LEFT JOIN recent r USING (user_id)

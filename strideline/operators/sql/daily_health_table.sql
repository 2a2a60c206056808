-- uses: stage_heart_rate, stage_sleep, stage_daily_stats, stage_stress_log, stage_body_composition_log, stage_activities
-- Every user-day of any staged table with all measures; of the logs the row extracted last.
WITH acts AS (
    SELECT user_id, CAST(start_time AS DATE) AS date, count(*) AS n, coalesce(sum(distance_meters), 0) AS metres, coalesce(sum(duration_seconds), 0) AS seconds
    FROM stage_activities WHERE start_time IS NOT NULL GROUP BY ALL
), stress AS (
    SELECT * FROM stage_stress_log QUALIFY row_number() OVER (PARTITION BY user_id, date ORDER BY extracted_at DESC) = 1
), body AS (
    SELECT * FROM stage_body_composition_log QUALIFY row_number() OVER (PARTITION BY user_id, date ORDER BY extracted_at DESC) = 1
), days AS (
    SELECT user_id, date FROM stage_heart_rate UNION SELECT user_id, date FROM stage_sleep UNION SELECT user_id, date FROM stage_daily_stats
    UNION SELECT user_id, date FROM stress UNION SELECT user_id, date FROM body UNION SELECT user_id, date FROM acts
)
SELECT d.user_id, d.date, h.* EXCLUDE (user_id, date, extracted_at), s.* EXCLUDE (user_id, date, extracted_at),
       t.* EXCLUDE (user_id, date, extracted_at), x.* EXCLUDE (user_id, date, extracted_at), b.* EXCLUDE (user_id, date, extracted_at),
       coalesce(n, 0) AS activities_count, CAST(round(coalesce(metres, 0) * 0.001, 2) AS DECIMAL(20, 2)) AS total_distance_km,
       CAST(round(CAST(coalesce(seconds, 0) AS DECIMAL(20, 0)) / 60, 0) AS BIGINT) AS total_activity_duration_minutes
FROM days d
LEFT JOIN stage_heart_rate h ON h.user_id = d.user_id AND h.date = d.date
LEFT JOIN stage_sleep s ON s.user_id = d.user_id AND s.date = d.date
LEFT JOIN stage_daily_stats t ON t.user_id = d.user_id AND t.date = d.date
LEFT JOIN stress x ON x.user_id = d.user_id AND x.date = d.date
LEFT JOIN body b ON b.user_id = d.user_id AND b.date = d.date
LEFT JOIN acts a ON a.user_id = d.user_id AND a.date = d.date

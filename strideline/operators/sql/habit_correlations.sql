-- uses: daily_health_table
-- Correlation of each habit with the next day's resting rate, from 14 pairs on.
WITH pairs AS (
    SELECT a.user_id, habit, value, b.resting_heart_rate AS rate
    FROM (
        SELECT user_id, date, unnest(['steps', 'training', 'sleep', 'stress']) AS habit,
               unnest([total_steps::DOUBLE, total_activity_duration_minutes::DOUBLE, total_sleep_seconds::DOUBLE, avg_stress_level::DOUBLE]) AS value
        FROM daily_health_table
    ) a JOIN daily_health_table b ON b.user_id = a.user_id AND b.date = a.date + 1
    WHERE value IS NOT NULL AND b.resting_heart_rate <> 0 AND (habit <> 'stress' OR value >= 0)
)
SELECT user_id, habit, count(*) AS days,
       CASE WHEN min(value) < max(value) AND min(rate) < max(rate) THEN round(corr(value, rate), 6) END AS correlation
FROM pairs GROUP BY user_id, habit HAVING count(*) >= 14

-- uses: stage_activities
-- Every day's minutes, faded by 1/7 or 1/42 for each day since, summed over all days so far.
WITH trained AS (
    SELECT user_id, CAST(start_time AS DATE) AS date, coalesce(sum(duration_seconds), 0) / 60 AS minutes
    FROM stage_activities WHERE start_time < TIMESTAMP '2025-01-01 00:00:00' GROUP BY ALL
), days AS (
    SELECT user_id, CAST(unnest(generate_series(min(date), DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS date
    FROM trained GROUP BY user_id
)
SELECT d.user_id, d.date, coalesce(sum(t.minutes) FILTER (t.date = d.date), 0) AS minutes,
       sum(t.minutes / 7 * power(6 / 7, d.date - t.date)) AS fatigue,
       sum(t.minutes / 42 * power(41 / 42, d.date - t.date)) AS fitness
FROM days d JOIN trained t ON t.user_id = d.user_id AND t.date <= d.date
GROUP BY d.user_id, d.date

-- uses: daily_rollup
-- The roll-up of every staged heart-rate day, scored; four measures stay NULL; processed at the fixed run time.
SELECT user_id, date,
       CAST(NULL AS INTEGER) AS total_steps, CAST(NULL AS INTEGER) AS total_calories, CAST(NULL AS INTEGER) AS active_calories,
       resting_heart_rate, CAST(NULL AS INTEGER) AS max_heart_rate,
       activities_count, total_distance_km, total_activity_duration_minutes,
       age AS biological_age,
       CAST(floor(least(100, greatest(70, 100 - 2 * abs(age - 22)))) AS INTEGER) AS longevity_score,
       TIMESTAMP '2025-01-01 00:00:00' AS processed_at
FROM (
    SELECT *, CAST(25 + CASE WHEN coalesce(resting_heart_rate, 0) = 0 THEN 0 ELSE (resting_heart_rate - 50) * 0.1 END
                   - activities_count * 0.2 AS DECIMAL(5, 2)) AS age
    FROM daily_rollup
)

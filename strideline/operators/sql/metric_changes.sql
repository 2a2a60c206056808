-- uses: upsert_daily_metrics
-- The stored metrics before and after the upsert, measure by measure, where they differ.
WITH before AS (
    SELECT user_id, date, column_name, value
    FROM (SELECT user_id, date, CAST(COLUMNS(* EXCLUDE (user_id, date, processed_at)) AS DECIMAL(12, 2)) FROM daily_metrics_store)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (resting_heart_rate, activities_count, total_distance_km,
                                                     total_activity_duration_minutes, biological_age, longevity_score))
), after AS (
    SELECT user_id, date, column_name, value
    FROM (SELECT user_id, date, CAST(COLUMNS(* EXCLUDE (user_id, date, processed_at)) AS DECIMAL(12, 2)) FROM upsert_daily_metrics)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (resting_heart_rate, activities_count, total_distance_km,
                                                     total_activity_duration_minutes, biological_age, longevity_score))
)
SELECT a.user_id, a.date, a.column_name, CASE WHEN b.user_id IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       b.value AS old_value, a.value AS new_value, TIMESTAMP '2025-01-01 00:00:00' AS changed_at
FROM after a LEFT JOIN before b ON a.user_id = b.user_id AND a.date = b.date AND a.column_name = b.column_name
WHERE a.value IS DISTINCT FROM b.value

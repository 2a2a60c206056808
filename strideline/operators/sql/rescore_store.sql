-- Stored days whose age or score differs from the formula.
WITH scored AS (
    SELECT *, 25 + CASE WHEN resting_heart_rate <> 0 THEN (resting_heart_rate - 50) * 0.1 ELSE 0 END - activities_count * 0.2 AS age FROM daily_metrics_store
), renewed AS (
    SELECT *, TRY_CAST(age AS DECIMAL(5, 2)) AS new_age, CAST(floor(least(100, greatest(70, 100 - 2 * abs(age - 22)))) AS INT) AS new_score FROM scored
)
SELECT user_id, date, biological_age AS old_age, new_age, longevity_score AS old_score, new_score
FROM renewed WHERE biological_age IS DISTINCT FROM new_age OR longevity_score IS DISTINCT FROM new_score

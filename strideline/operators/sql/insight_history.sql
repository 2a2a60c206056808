-- Health-insights history rows: velocity rounded half away from zero to 3 decimals; undefined scores NULL.
SELECT user_id, date, biological_age,
       CAST(CASE WHEN coalesce(biological_age, 0) = 0 THEN 0 ELSE round((biological_age - 25) / 25.0, 3) END AS DECIMAL(5, 3)) AS aging_velocity,
       longevity_score, CAST(NULL AS INTEGER) AS activity_consistency, CAST(NULL AS INTEGER) AS recovery_score,
       TIMESTAMP '2025-01-01 00:00:00' AS created_at, TIMESTAMP '2025-01-01 00:00:00' AS updated_at
FROM daily_metrics_store

-- Aging velocity (a - 25) / 25 and years gained 25 - a per stored day; 0 when the age is NULL or 0.
SELECT user_id, date,
       CASE WHEN coalesce(biological_age, 0) = 0 THEN 0.0 ELSE (CAST(biological_age AS DOUBLE) - 25.0) / 25.0 END AS aging_velocity,
       CASE WHEN coalesce(biological_age, 0) = 0 THEN 0.0 ELSE 25.0 - CAST(biological_age AS DOUBLE) END AS years_gained
FROM daily_metrics_store

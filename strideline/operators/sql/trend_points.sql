-- Stored rows dated in the 30 days before 2024-10-01, one chart point per user and date.
SELECT user_id, date, resting_heart_rate, total_steps, total_calories, activities_count,
       CAST(biological_age AS DOUBLE) AS biological_age, longevity_score
FROM daily_metrics_store WHERE date BETWEEN DATE '2024-09-01' AND DATE '2024-09-30'

-- Per user, seven aligned arrays of stored rows dated in the 30 days before 2024-10-01, ascending by date.
SELECT user_id,
       list(date ORDER BY date) AS dates,
       list(resting_heart_rate ORDER BY date) AS resting_heart_rate,
       list(total_steps ORDER BY date) AS total_steps,
       list(total_calories ORDER BY date) AS total_calories,
       list(activities_count ORDER BY date) AS activities_count,
       list(CAST(biological_age AS DOUBLE) ORDER BY date) AS biological_age,
       list(longevity_score ORDER BY date) AS longevity_score
FROM daily_metrics_store WHERE date BETWEEN DATE '2024-09-01' AND DATE '2024-09-30'
GROUP BY user_id

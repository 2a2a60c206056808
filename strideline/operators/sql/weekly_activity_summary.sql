-- Per user and week starting Monday: stored days, days with activity, activities, kilometres and mean score.
SELECT user_id, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS days,
       count(*) FILTER (WHERE activities_count > 0) AS active_days,
       CAST(sum(activities_count) AS BIGINT) AS activities,
       CAST(sum(total_distance_km) AS DECIMAL(20, 2)) AS total_km,
       avg(CAST(longevity_score AS DOUBLE)) AS mean_score
FROM daily_metrics_store GROUP BY 1, 2

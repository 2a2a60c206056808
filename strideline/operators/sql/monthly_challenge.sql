-- Monthly standings of wearers by experience points.
WITH months AS (
    SELECT date_trunc('month', date)::DATE AS month, user_id, sum(activities_count)::BIGINT AS activities,
           sum(total_distance_km)::DECIMAL(20,2) AS total_km
    FROM daily_metrics_store SEMI JOIN wearers USING (user_id) GROUP BY ALL
), points AS (SELECT *, trunc(activities * 100 + total_km * 10)::BIGINT AS xp FROM months)
SELECT *, rank() OVER (PARTITION BY month ORDER BY xp DESC) AS rank FROM points

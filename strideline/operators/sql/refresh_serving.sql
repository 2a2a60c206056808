-- uses: upsert_daily_metrics
-- The overview table after the stream: the dashboard overview of every wearer over the final stored metrics.
WITH m AS (SELECT * FROM upsert_daily_metrics),
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY date DESC) AS rn FROM m) WHERE rn = 1
),
totals AS (
    SELECT user_id, count(*) FILTER (WHERE activities_count > 0) AS streak_days,
           CAST(trunc(coalesce(sum(activities_count), 0) * 100 + coalesce(sum(total_distance_km), 0) * 10) AS BIGINT) AS xp
    FROM m GROUP BY user_id
)
SELECT w.user_id,
       CASE WHEN coalesce(l.biological_age, 0) = 0 THEN 25.0 ELSE CAST(l.biological_age AS DOUBLE) END AS current_bio_age,
       CASE WHEN coalesce(l.biological_age, 0) = 0 THEN 0.0 ELSE (CAST(l.biological_age AS DOUBLE) - 25.0) / 25.0 END AS aging_velocity,
       CAST(CASE WHEN coalesce(l.longevity_score, 0) = 0 THEN 80 ELSE l.longevity_score END AS INTEGER) AS longevity_score,
       CASE WHEN coalesce(l.biological_age, 0) = 0 THEN 0.0 ELSE 25.0 - CAST(l.biological_age AS DOUBLE) END AS years_gained,
       coalesce(t.streak_days, 0) AS streak_days,
       greatest(1, coalesce(t.xp, 0) // 1000) AS level,
       coalesce(t.xp, 0) AS xp
FROM (SELECT DISTINCT user_id FROM wearers) w
LEFT JOIN latest l USING (user_id)
LEFT JOIN totals t USING (user_id)

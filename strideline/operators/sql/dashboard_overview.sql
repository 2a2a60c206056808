-- uses: latest_metrics, active_days, xp_level
-- Per wearer overview with defaults for missing data.
SELECT w.user_id,
       CASE WHEN coalesce(l.biological_age, 0) = 0 THEN 25.0 ELSE CAST(l.biological_age AS DOUBLE) END AS current_bio_age,
       CASE WHEN coalesce(l.biological_age, 0) = 0 THEN 0.0 ELSE (CAST(l.biological_age AS DOUBLE) - 25.0) / 25.0 END AS aging_velocity,
       CAST(CASE WHEN coalesce(l.longevity_score, 0) = 0 THEN 80 ELSE l.longevity_score END AS INTEGER) AS longevity_score,
       CASE WHEN coalesce(l.biological_age, 0) = 0 THEN 0.0 ELSE 25.0 - CAST(l.biological_age AS DOUBLE) END AS years_gained,
       coalesce(a.streak_days, 0) AS streak_days,
       coalesce(x.level, 1) AS level,
       coalesce(x.xp, 0) AS xp
FROM (SELECT DISTINCT user_id FROM wearers) w
LEFT JOIN latest_metrics l USING (user_id)
LEFT JOIN active_days a USING (user_id)
LEFT JOIN xp_level x USING (user_id)

-- uses: lifetime_totals
-- xp = trunc(100 * activities + 10 * km); level = max(1, xp // 1000).
SELECT user_id, xp, greatest(1, xp // 1000) AS level FROM (
    SELECT user_id, CAST(trunc(coalesce(total_activities, 0) * 100 + coalesce(total_km, 0) * 10) AS BIGINT) AS xp FROM lifetime_totals
)

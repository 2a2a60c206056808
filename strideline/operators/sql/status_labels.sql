-- uses: dashboard_overview
-- Score tier, aging direction (exactly 0 counts as faster) and velocity as a percentage.
SELECT user_id,
       CASE WHEN longevity_score >= 90 THEN 'ELITE STATUS' ELSE 'OPTIMIZING' END AS score_tier,
       CASE WHEN aging_velocity < 0 THEN 'AGING SLOWER' ELSE 'AGING FASTER' END AS direction,
       aging_velocity * 100.0 AS velocity_percent
FROM dashboard_overview

-- uses: latest_metrics
-- Four threshold rules on each wearer's latest stored day, and the fallback when none fires.
WITH base AS (
    SELECT w.user_id, l.resting_heart_rate AS r, l.biological_age AS a, l.activities_count AS n, l.longevity_score AS s
    FROM (SELECT DISTINCT user_id FROM wearers) w LEFT JOIN latest_metrics l USING (user_id)
), fired AS (
    SELECT user_id, 1 AS rule_order, 'achievement' AS type, 'Elite Cardiovascular Fitness' AS title,
           'Resting heart rate of ' || r || ' bpm points to excellent cardiovascular fitness.' AS message,
           '+2.5 years life expectancy' AS impact, '❤️' AS icon
    FROM base WHERE r IS NOT NULL AND r <> 0 AND r <= 55
    UNION ALL
    SELECT user_id, 2, 'success', 'Biological Age Advantage',
           'Biological age of ' || printf('%.1f', CAST(round(a, 1) AS DOUBLE)) || ' is below your calendar age.',
           '+' || printf('%.1f', CAST(round(25 - a, 1) AS DOUBLE)) || ' years gained', '🧬'
    FROM base WHERE a IS NOT NULL AND a <> 0 AND a < 25
    UNION ALL
    SELECT user_id, 3, 'success', 'Active Lifestyle', 'You logged ' || n || ' activities on your latest day.',
           '+1.2 years life expectancy', '🏃'
    FROM base WHERE n > 0
    UNION ALL
    SELECT user_id, 4, 'achievement', 'Longevity Master', 'Longevity score of ' || s || '/100 is among the best.',
           'Maximum optimization achieved', '🏆'
    FROM base WHERE s >= 90
)
SELECT * FROM fired
UNION ALL
SELECT user_id, 5, 'recommendation', 'Start Your Journey', 'Sync your wearable to start tracking your longevity metrics.',
       'Begin optimization', '🚀'
FROM base WHERE user_id NOT IN (SELECT user_id FROM fired)

-- uses: health_insights
-- Distinct wearers per rule; all five rules listed.
SELECT r.rule_order, r.type, r.title, CAST(count(DISTINCT i.user_id) AS BIGINT) AS users
FROM (VALUES (1, 'achievement', 'Elite Cardiovascular Fitness'), (2, 'success', 'Biological Age Advantage'),
             (3, 'success', 'Active Lifestyle'), (4, 'achievement', 'Longevity Master'),
             (5, 'recommendation', 'Start Your Journey')) r(rule_order, type, title)
LEFT JOIN health_insights i ON i.rule_order = r.rule_order
GROUP BY 1, 2, 3

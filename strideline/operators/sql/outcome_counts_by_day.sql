-- uses: payload_outcomes
-- Distinct fetches and users per requested day, kind and outcome.
SELECT date, kind, outcome, count(DISTINCT fetch_id) AS fetches, count(DISTINCT user_id) AS users
FROM payload_outcomes GROUP BY 1, 2, 3

-- uses: seed_user_settings
-- Enabled wearers due at 2025-01-01 06:00 and the days to fetch for each.
WITH fetched AS (
    SELECT user_id, max(fetched_at) AS last_fetched_at, max(date) AS last_date FROM raw_fetches
    WHERE kind IN ('activities', 'heart_rate', 'sleep', 'daily_stats', 'stress', 'body_composition')
      AND error IS NULL AND fetched_at <= TIMESTAMP '2025-01-01 06:00:00'
    GROUP BY user_id
), planned AS (
    SELECT user_id, lower(trim(sync_frequency, E' \t\r\n')) AS given FROM seed_user_settings
    WHERE coalesce(sync_enabled, true) AND user_id IN (SELECT user_id FROM wearers)
), named AS (
    SELECT user_id, CASE WHEN given IN ('hourly', 'weekly') THEN given ELSE 'daily' END AS frequency FROM planned
)
SELECT user_id, frequency, last_fetched_at,
       CASE WHEN last_date IS NULL THEN DATE '2024-12-25' ELSE least(last_date + 1, DATE '2024-12-31') END AS from_date,
       DATE '2024-12-31' AS to_date
FROM named LEFT JOIN fetched USING (user_id)
WHERE last_fetched_at IS NULL OR last_fetched_at < CASE frequency
    WHEN 'hourly' THEN TIMESTAMP '2025-01-01 06:00:00' WHEN 'weekly' THEN TIMESTAMP '2024-12-26 00:00:00' ELSE TIMESTAMP '2025-01-01 00:00:00' END

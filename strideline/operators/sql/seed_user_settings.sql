-- One settings row per user: the latest stored record as is, or the defaults stamped at the run time.
WITH latest AS (
    SELECT user_id, sync_enabled, sync_frequency, created_at, updated_at FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, setting_id DESC) AS rn
        FROM sync_settings WHERE user_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT * FROM latest
UNION ALL
SELECT DISTINCT user_id, true, 'daily', TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2025-01-01 00:00:00'
FROM wearers WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM latest)

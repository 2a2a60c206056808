-- Each user's stored row with the greatest date, unchanged.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY date DESC) AS rn FROM daily_metrics_store
) WHERE rn = 1

-- The seven days before 2025-01-01 for every wearer.
SELECT DISTINCT w.user_id, CAST(DATE '2025-01-01' - INTERVAL (d) DAY AS DATE) AS date
FROM wearers w, range(1, 8) t(d) WHERE w.user_id IS NOT NULL
